"""Read and write plain or compressed CSV files with headers, and read their raw lines."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbstone.functions.quoting import column
from kerbstone.functions.text import source_file_name
from kerbstone.operators.cleaning import cast_columns
from kerbstone.operators.ordering import SlicedGroups
from kerbstone.operators.profiling import column_profile
from kerbstone.schemas import STRING, schema

# RFC 4180 quoting with one record per line, so uncompressed files are splittable and an unclosed
# quote corrupts only its own line. nullValue is a sentinel that never occurs in the data, so an
# empty field is read as null and a quoted empty field as an empty string.
QUOTED_READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\uffff"}

# Allow line breaks in values. Each file is then read by a single task, and an unclosed quote would
# consume the following lines, so fail fast on malformed records.
MULTI_LINE_READ_OPTIONS = {
    **QUOTED_READ_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "columnPruning": "false",
}

# Files written with these options round-trip losslessly with MULTI_LINE_READ_OPTIONS.
LOSSLESS_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_reader_options(multi_line: bool) -> dict[str, str]:
    """Return Spark reader options for single-line or multi-line quoted CSV with a header."""
    return MULTI_LINE_READ_OPTIONS if multi_line else QUOTED_READ_OPTIONS


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: StructType | None = None,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files with headers. Extra reader ``options``, such as ``sep``, are passed to Spark.

    The ``columns`` schema is applied by position, and values that cannot be cast become null.
    If omitted, the schema is inferred, which costs an extra pass. Each line produces one row unless
    ``multi_line`` allows line breaks in quoted values; a malformed record then fails the job.
    """
    reader = spark.read.format("csv").options(
        **{**get_reader_options(multi_line), **options}
    )
    paths = paths if isinstance(paths, str) else list(paths)
    if columns is None:
        return reader.option("inferSchema", "true").load(paths)
    raw_df = reader.schema(schema(**dict.fromkeys(columns.names, STRING))).load(paths)
    if multi_line:
        raw_df = fail_on_unclosed_quotes(raw_df, options.get("sep", ","))
    return cast_columns(raw_df, {field.name: field.dataType for field in columns})


def fail_on_unclosed_quotes(raw_df: DataFrame, separator: str = ",") -> DataFrame:
    """Fail if an unclosed quote in the last field has consumed the rest of a multi-line file.

    This is the only unclosed quote that preserves the field count, so Spark cannot detect it.
    """
    last_col = raw_df.columns[-1]
    field_pattern = rf"[^\n\Q{separator}\E]*+"
    last_record_pattern = rf"\n{field_pattern}(?:\Q{separator}\E{field_pattern}){{{len(raw_df.columns) - 1}}}\n?\z"
    has_unclosed_quote = column(last_col).contains(separator) & column(last_col).rlike(
        last_record_pattern
    )
    error_message = concat(
        lit("A quote is never closed: "), left(column(last_col), lit(100))
    )
    return raw_df.filter(
        when(has_unclosed_quote, raise_error(error_message)).otherwise(True)
    )


def profile_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Profile CSV files, returning each column's inferred type and missing value count."""
    profile = column_profile(read_csv(spark, paths, None, multi_line, **options))
    return profile.drop("missing_after").withColumnRenamed("missing_before", "missing")


def write_csv(df: DataFrame, path: str, mode: str = "append", **options: str) -> None:
    """Write UTF-8 CSV files, each with one header, that :func:`read_csv` reads back losslessly."""
    df.write.mode(mode).options(**{**LOSSLESS_WRITE_OPTIONS, **options}).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``file_name``, ``byte_offset`` and ``line_text`` rows."""
    lines = spark.read.text(path, lineSep="\n").select(
        source_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("arrival"),
        "value",
    )
    sliced_groups = SlicedGroups(lines, ["file_name"], ["arrival"], col("split"))
    lines_with_offsets = sliced_groups.with_sum_before(
        octet_length("value") + 1, "byte_offset"
    )
    return lines_with_offsets.select("file_name", "byte_offset", _extract_line_text())


def read_body_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all non-header lines under ``input_dir`` as ``line_text``, without a shuffle."""
    first_split_file_hash = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    )
    lines = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    tagged_lines = lines.select(
        "value", coalesce(first_split_file_hash, lit(0)).alias("opened_file")
    )
    return tagged_lines.mapInArrow(_skip_header_lines, "value string").select(
        _extract_line_text()
    )


def _skip_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's first line, relying on row order within a split. SQL would need a shuffle."""
    previous_hash = 0
    for batch in filter(len, batches):
        file_hashes = batch["opened_file"].to_numpy()
        is_header = (file_hashes != 0) & (
            file_hashes != np.append(previous_hash, file_hashes[:-1])
        )
        yield batch.select(["value"]).filter(~is_header)
        previous_hash = file_hashes[-1]


def _extract_line_text() -> Column:
    line = col("value")
    without_trailing_cr = when(line.endswith("\r"), left(line, length(line) - 1))
    return without_trailing_cr.otherwise(line).alias("line_text")
