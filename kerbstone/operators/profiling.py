"""Summary statistics and missing-value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from kerbstone.functions.numbers import finite_or_null, nan_to_null
from kerbstone.functions.quoting import column
from kerbstone.operators.cleaning import is_missing
from kerbstone.operators.ordering import SlicedGroups

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the exact count, mean, sample stddev, min, quantiles and max of ``value`` per group.

    Nulls, NaNs and groups with no values are excluded. A quantile ``q`` is interpolated
    linearly at position ``q * (n - 1)`` of the sorted values.

    The input is scanned once to count each distinct value. The values are ranked in slices so
    that, unlike with Spark's built-in ``percentile``, no task has to hold a whole group.
    """
    counts_df = (
        df.select(*group_cols, nan_to_null(value).alias("_value"))
        .filter(col("_value").isNotNull())
        .groupBy(*group_cols, "_value")
        .agg(count("*").alias("_times"))
    )
    value = col("_value")
    freq = col("_times")
    group_size = col("_size")
    ranked_df = SlicedGroups(counts_df, group_cols, ["_value"]).with_sum_before(
        freq, "_smaller", _size=freq, _sum=freq * value
    )
    mean = col("_sum") / group_size
    is_constant = F.min(value) == F.max(value)
    sum_squares = when(is_constant, 0.0).otherwise(
        F.sum(freq * (value - mean) * (value - mean))
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.sum(freq).alias("value_count"),
        when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean_value"),
        sqrt(try_divide(sum_squares, F.sum(freq) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max(value).alias("max_value"),
    )


def describe_groups(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Run :func:`summarize` on several columns, returning one row per group and ``column_name``."""
    numeric_df = df.select(
        *group_cols, *(column(name).cast("double").alias(name) for name in columns)
    )
    unpivoted_df = numeric_df.unpivot(
        list(group_cols), list(map(column, columns)), "column_name", "_cell"
    )
    return summarize(unpivoted_df, col("_cell"), [*group_cols, "column_name"])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics of each column's finite values. The count is 0 if there are none."""
    finite_df = df.select(
        *(finite_or_null(column(name)).alias(name) for name in columns)
    )
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    stats_df = names_df.join(
        describe_groups(finite_df, columns, []), "column_name", "left"
    )
    return stats_df.fillna({"value_count": 0})


def describe_approximately(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0001
) -> DataFrame:
    """Summarize each column's finite values in one scan, with exact count, min and max.

    Quartiles are approximate: each is a value from the column whose rank is off by at most
    ``relative_error * n``.
    """
    summaries = []
    for name in columns:
        value = finite_or_null(column(name))
        quartiles = percentile_approx(
            value, list(QUARTILES.values()), int(1 / relative_error)
        )
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                F.min(value).alias("min_value"),
                *(
                    quartiles[index].alias(label)
                    for index, label in enumerate(QUARTILES)
                ),
                F.max(value).alias("max_value"),
            )
        )
    return aggregate_to_rows(df, summaries)


def column_profile(
    df: DataFrame, fill_values: Mapping[str, float | str] | None = None
) -> DataFrame:
    """Return each column's type and null/NaN count before and after applying ``fill_values``."""
    filled_cols = {
        name: f"_filled_{index}" for index, name in enumerate(fill_values or {})
    }
    extended_df = df.withColumns(
        {alias: column(name) for name, alias in filled_cols.items()}
    )
    if filled_cols:
        extended_df = extended_df.fillna(
            {alias: fill_values[name] for name, alias in filled_cols.items()}
        )
    profiles = []
    for field in df.schema:
        filled_field = extended_df.schema[filled_cols.get(field.name, field.name)]
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count_if(is_missing(field)).alias("missing_before"),
                count_if(is_missing(filled_field)).alias("missing_after"),
            )
        )
    return aggregate_to_rows(extended_df, profiles)


def aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute several structs of aggregates in one scan and return each struct as a row."""
    return df.agg(array(*summaries).alias("_summaries")).select(inline("_summaries"))


def _interpolate_quantile(quantile: float) -> Column:
    position = (col("_size") - 1) * quantile
    lower, upper = (
        F.max(when(col("_smaller") <= index, col("_value")))
        for index in (floor(position), ceil(position))
    )
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
