"""Select the top-ranked rows of a table or of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from kerbstone.operators.cleaning import drop_incomplete
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.workspace import checkpoint_dataframe


def rows_with_max(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with the maximum ``value_col``, overall or per group, ignoring null and NaN.

    The maxima are aggregated first and then matched in a second scan, which avoids shuffling
    a large group or many tied rows into a single task.
    """
    df = drop_incomplete(df, [value_col])
    if not group_cols:
        return df.filter(col(value_col) == df.agg(F.max(value_col)).scalar())
    # Compare structs to make the join null-safe.
    join_key = struct(*group_cols, value_col)
    max_df = (
        df.groupBy(*group_cols)
        .agg(F.max(value_col).alias(value_col))
        .select(join_key.alias("_peak"))
    )
    return df.join(
        broadcast_if_small(checkpoint_dataframe(max_df)),
        join_key == col("_peak"),
        "left_semi",
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, overall or per group, with a 1-based ``rank_col``.

    Each task keeps only its local top ``k`` rows per group before the shuffle. With groups, Spark
    does so for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
