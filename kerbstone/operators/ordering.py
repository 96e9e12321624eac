"""Range partitioning and running aggregates for groups of any size.

A window over a group runs in a single task. This module splits each group into consecutive
*slices* instead, applies the window per slice, and combines them using one summary row per slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from kerbstone.functions.quoting import column
from kerbstone.session import get_shuffle_partitions
from kerbstone.workspace import checkpoint_dataframe

_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` globally by applying :func:`range_partition` and sorting each partition."""
    return range_partition(df, order_by, num_partitions).sortWithinPartitions(*order_by)


def range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range partition ``df`` evenly on ``order_by``, splitting skewed keys across partitions.

    Sampling the boundaries costs an extra pass over ``df``. Ties are broken by a hash of the row
    and its input partition. Unlike a random number, this is deterministic when tasks are retried
    after executor loss. Floats are excluded from the hash because a recomputed sum can differ.
    """
    hash_cols = (
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    )
    tie_break = xxhash64(spark_partition_id(), *hash_cols)
    return (
        df.withColumn("_tie_break", tie_break)
        .repartitionByRange(
            num_partitions or get_shuffle_partitions(df.sparkSession),
            *order_by,
            "_tie_break",
        )
        .drop("_tie_break")
    )


class SlicedGroups:
    """Rows grouped by ``group_cols``, ordered by ``order_by`` and split into slices.

    ``slice_id`` is any expression that is non-decreasing in the sort order. If omitted, the rows
    are range partitioned and checkpointed, which fixes the sampled boundaries for all later steps.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        slice_id: Column | None = None,
    ) -> None:
        if slice_id is None:
            partitioned_df = df.repartitionByRange(*group_cols, *order_by)
            df = checkpoint_dataframe(
                partitioned_df.withColumn("_number", spark_partition_id())
            )
        else:
            df = df.withColumn("_number", slice_id)
        # Use one struct as both the join key and the window partition key, so they share a shuffle
        # and the join is null-safe.
        self._rows = df.withColumn("_slice", struct(*group_cols, "_number")).drop(
            "_number"
        )
        self._group = Window.partitionBy(*(col("_slice")[name] for name in group_cols))
        self._earlier_slices = _preceding_rows_frame(
            self._group.orderBy("_slice._number")
        )
        self._earlier_rows = _preceding_rows_frame(
            Window.partitionBy("_slice").orderBy(*order_by)
        )

    def with_position(self, output_col: str) -> DataFrame:
        """Add each row's 0-based position in its group."""
        return self.with_sum_before(lit(1), output_col)

    def with_sum_before(
        self, value: Column, output_col: str, **group_sums: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` over the group's preceding rows (0 for the first row).

        Each of ``group_sums`` adds a column with that expression's sum over the whole group.
        """

        def null_safe_add(left: Column, right: Column) -> Column:
            return coalesce(left, lit(0)) + coalesce(right, lit(0))

        return self._with_before(F.sum, null_safe_add, value, output_col, group_sums)

    def with_max_before(self, value: Column, output_col: str) -> DataFrame:
        """Add the maximum non-null ``value`` over the group's preceding rows, or null if none."""
        return self._with_before(F.max, greatest, value, output_col, {})

    def _with_before(
        self,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        value: Column,
        output_col: str,
        group_sums: dict[str, Column],
    ) -> DataFrame:
        slice_aggs_df = self._rows.groupBy("_slice").agg(
            aggregate(value).alias("_own"),
            *(F.sum(expr).alias(alias) for alias, expr in group_sums.items()),
        )
        prefix_aggs_df = slice_aggs_df.select(
            "_slice",
            aggregate(col("_own")).over(self._earlier_slices).alias("_carried"),
            *(F.sum(alias).over(self._group).alias(alias) for alias in group_sums),
        )
        running_agg = combine(
            col("_carried"), aggregate(value).over(self._earlier_rows)
        )
        joined_df = self._rows.join(prefix_aggs_df, "_slice")
        return joined_df.withColumn(output_col, running_agg).drop("_slice", "_carried")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
