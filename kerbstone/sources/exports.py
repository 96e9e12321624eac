"""Parquet exports for consumers outside the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, format_string, spark_partition_id

from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.ordering import SlicedGroups, range_partition
from kerbstone.workspace import checkpoint_dataframe

# Spark pads part file numbers to only five digits. Within one range, they all have the same width.
FILES_PER_RANGE = 10_000


def write_balanced_files(df: DataFrame, path: str, file_count: int) -> None:
    """Overwrite ``path`` with ``file_count`` Parquet files of similar size."""
    df.repartition(file_count).write.mode("overwrite").parquet(path)


def write_sorted(
    df: DataFrame, path: str, sort_by: Sequence[str], file_count: int | None = None
) -> None:
    """Overwrite ``path`` with Parquet files that are globally sorted when read in path order.

    Writes one file per task, ``spark.sql.shuffle.partitions`` by default. Files go in zero-padded
    ``sort_range=<number>`` directories so that the order holds for any number of files.
    """
    range_id = format_string("%06d", floor(spark_partition_id() / FILES_PER_RANGE))
    partitioned_df = range_partition(df, sort_by, file_count).withColumn(
        "sort_range", range_id
    )
    writer = partitioned_df.sortWithinPartitions(
        "sort_range", *sort_by
    ).write.partitionBy("sort_range")
    writer.options(maxRecordsPerFile=0, partitionOverwriteMode="static").parquet(
        path, "overwrite"
    )


def read_sorted(spark: SparkSession, path: str, row_number_column: str) -> DataFrame:
    """Read the output of :func:`write_sorted` and add a 1-based row number in file order.

    The row number is the row's index in its file plus the row counts of all preceding files, so
    only one count per file is shuffled.
    """
    df = spark.read.parquet(path).withColumns(
        {"_file": col("_metadata.file_path"), "_index": col("_metadata.row_index")}
    )
    row_counts = SlicedGroups(df.groupBy("_file").count(), [], ["_file"])
    offsets_df = checkpoint_dataframe(
        row_counts.with_sum_before(col("count"), "_start").drop("count")
    )
    return (
        df.join(broadcast_if_small(offsets_df), "_file")
        .withColumn(row_number_column, col("_start") + col("_index") + 1)
        .drop("sort_range", "_file", "_index", "_start")
    )
