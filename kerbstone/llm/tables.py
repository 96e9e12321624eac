"""Readers for the corpus tables in a data directory, and the train/holdout split of the labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from kerbstone.sources.inputs import get_table_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% holdout set reserved for model evaluation."""
    return coalesce(crc32(doc_id.cast("string")) % NUM_FOLDS == 0, lit(False))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return labels.select("doc_id", col(label_col).alias("label"))
