"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone import schemas
from kerbstone.schemas import STRING, schema
from kerbstone.sources import files

TABLE_SCHEMAS = {
    "fhv_trips": schema(schemas.FHV_TRIPS, source_file=STRING),
    "fhv_csv_lines": schemas.TEXT_LINES,
    "green_trips": schema(schemas.GREEN_TRIPS, source_file=STRING),
    "yellow_trips": schema(schemas.YELLOW_TRIPS, source_file=STRING),
    "taxi_zones": schemas.ZONES,
    "housing_transactions": schemas.HOUSING_SALES,
    "housing_leases": schemas.HOUSING_LEASES,
    "housing_archives": schemas.ARCHIVE_RELEASES,
    "purchases": schemas.PURCHASES,
    "topic_messages": schemas.MESSAGES,
}

# Approximate micro-batch size when a stream is processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files that arrive in a directory."""
    reader = spark.readStream.schema(read_schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source needs a glob to accept a single file or a directory that does not exist yet.
    return reader.parquet(files.escape_glob(files.qualify_path(spark, path)))
