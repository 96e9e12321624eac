"""Declarative data quality checks that report failure counts and the failing rows."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from kerbstone.operators.profiling import aggregate_to_rows

UNIQUE = "unique"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Check:
    """A ``unique`` or ``not_null`` constraint on one column of a model."""

    model: str
    column: str
    rule: str

    def __post_init__(self) -> None:
        if self.rule not in (UNIQUE, NOT_NULL):
            raise ValueError(
                f"Unknown check {self.rule!r}; use {UNIQUE!r} or {NOT_NULL!r}"
            )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` and any extra aggregates.

    Rows with a null in any key column are excluded.
    """
    non_null_df = df.filter(
        reduce(operator.and_, (col(name).isNotNull() for name in key_cols))
    )
    counts_df = non_null_df.groupBy(*key_cols).agg(
        count("*").alias("occurrences"), *extra_aggs
    )
    return counts_df.filter(col("occurrences") > 1)


def find_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with the column name in ``failed_column``."""
    failing_df = df.filter(
        reduce(operator.or_, (col(name).isNull() for name in columns))
    )
    failed_cols = array(*(when(col(name).isNull(), name) for name in columns))
    return failing_df.select(explode(failed_cols).alias("failed_column"), "*").dropna(
        subset="failed_column"
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run all checks, even if some fail, and return one row per check with its ``failures`` count.

    ``unique`` counts duplicated non-null values, and ``not_null`` counts rows with a null.
    All ``not_null`` checks on a model share one scan.
    """
    if not checks:
        raise ValueError("No checks were declared")
    reports = []
    null_counts: dict[str, list[Column]] = {}
    for check in checks:
        if check.rule == UNIQUE:
            duplicates_df = find_duplicate_keys(models[check.model], [check.column])
            reports.append(
                aggregate_to_rows(
                    duplicates_df, [_build_check_result(check, count("*"))]
                )
            )
        else:
            null_count = count_if(col(check.column).isNull())
            null_counts.setdefault(check.model, []).append(
                _build_check_result(check, null_count)
            )
    reports += [
        aggregate_to_rows(models[name], counts) for name, counts in null_counts.items()
    ]
    return reduce(DataFrame.union, reports).withColumn("passed", col("failures") == 0)


def _build_check_result(check: Check, failure_count: Column) -> Column:
    return struct(
        lit(check.model).alias("model_name"),
        lit(check.column).alias("column_name"),
        lit(check.rule).alias("check_name"),
        failure_count.alias("failures"),
    )
