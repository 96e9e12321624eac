"""Parse and validate unquoted for-hire CSV files that may contain malformed records.

Functions that take ``lines`` expect the ``file_name``, ``byte_offset`` and ``line_text`` columns
returned by :func:`kerbstone.sources.delimited.read_lines`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType

from kerbstone.functions.evaluation import evaluate_once
from kerbstone.functions.numbers import INTEGER_PATTERN, PLAIN_NUMBER_PATTERN, parse_id
from kerbstone.functions.text import is_blank, matches, split_fields
from kerbstone.functions.times import parse_time
from kerbstone.operators.ordering import SlicedGroups
from kerbstone.plans.trips.reports import build_daily_report
from kerbstone.plans.trips.zones import read_zones
from kerbstone.schemas import FHV_TRIPS, LONG, TIMESTAMP_NTZ
from kerbstone.sources.delimited import read_body_lines
from kerbstone.sources.exports import write_balanced_files

SEPARATOR = ","

# Lines are numbered in slices of this size, so a large file is distributed across tasks.
SLICE_BYTES = 1024 * 1024


def read_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each data line under ``input_dir`` as a trip. Invalid or missing fields become null."""
    line = col("line_text")
    fields = evaluate_once(split(line, SEPARATOR, len(FHV_TRIPS) + 1)).alias("fields")
    split_lines = (
        read_body_lines(spark, input_dir).filter(~is_blank(line)).select(fields)
    )
    raw_values = (
        nullif(get("fields", index), lit("")) for index in range(len(FHV_TRIPS))
    )
    return split_lines.select(
        *(
            _parse_field(value, field.dataType).alias(field.name)
            for value, field in zip(raw_values, FHV_TRIPS)
        )
    )


def csv_to_parquet(
    spark: SparkSession, input_dir: str, output_dir: str, file_count: int
) -> DataFrame:
    """Overwrite ``output_dir`` with parsed trips in evenly sized Parquet files and return them."""
    write_balanced_files(read_trips(spark, input_dir), output_dir, file_count)
    return spark.read.schema(FHV_TRIPS).parquet(output_dir)


def build_month_report(
    spark: SparkSession, input_dir: str, zones_csv: str, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with parsed trips as Parquet and build the daily report from it."""
    read_trips(spark, input_dir).write.mode("overwrite").parquet(output_dir)
    trips = spark.read.schema(FHV_TRIPS).parquet(output_dir)
    return build_daily_report(trips, read_zones(spark, zones_csv))


def add_line_numbers(lines: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return each data line with ``source_row``, its 0-based index among its file's data lines."""
    slice_id = floor(col("byte_offset") / slice_bytes)
    sliced_groups = SlicedGroups(
        _filter_data_lines(lines), ["file_name"], ["byte_offset"], slice_id
    )
    return sliced_groups.with_position("source_row").select(
        "file_name", "source_row", "line_text"
    )


def find_bad_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that violate the trip schema, with the first failed check as ``reason``."""

    def has_parse_failure(data_type: DataType) -> Column:
        indices = [
            index
            for index, field in enumerate(FHV_TRIPS)
            if field.dataType == data_type
        ]
        raw_values = (get("fields", index) for index in indices)
        failures = (
            (value != "") & _parse_field(value, data_type).isNull()
            for value in raw_values
        )
        return reduce(operator.or_, failures)

    reason = (
        when(size("fields") < len(FHV_TRIPS), "too_few_fields")
        .when(size("fields") > len(FHV_TRIPS), "too_many_fields")
        .when(has_parse_failure(TIMESTAMP_NTZ), "bad_time")
        .when(has_parse_failure(LONG), "bad_location")
    )
    return (
        _filter_data_lines(lines)
        .withColumn("fields", split_fields(col("line_text"), SEPARATOR))
        .select("file_name", "byte_offset", reason.alias("reason"), "line_text")
        .filter(col("reason").isNotNull())
    )


def quarantine_bad_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the :func:`find_bad_lines` result as Parquet and return it."""
    bad_lines = find_bad_lines(lines)
    bad_lines.hint("rebalance").write.mode("overwrite").parquet(output_dir)
    return lines.sparkSession.read.schema(bad_lines.schema).parquet(output_dir)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header column.

    Spark infers a single schema for all files; inferring per file exposes schema drift.
    """
    is_header = (col("byte_offset") == 0) & ~is_blank(col("line_text"))
    headers = _explode_fields(lines.filter(is_header)).withColumnRenamed(
        "cell", "column_name"
    )
    cell = col("cell")
    cell_type = (
        when(cell.contains(":") & parse_time(cell).isNotNull(), "timestamp")
        .when(matches(cell, INTEGER_PATTERN), "bigint")
        .when(matches(cell, PLAIN_NUMBER_PATTERN), "double")
        .otherwise("string")
    )

    def all_types_in(*types: str) -> Column:
        return bool_and(col("cell_type").isin(*types))

    column_type = (
        when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("timestamp"), "timestamp")
    )
    column_stats = (
        _explode_fields(_filter_data_lines(lines))
        .filter(cell != "")
        .withColumn("cell_type", cell_type)
        .groupBy("file_name", "column_position")
        .agg(column_type.alias("inferred_type"), count("*").alias("value_count"))
    )
    inferred_types = headers.join(
        column_stats, ["file_name", "column_position"], "left"
    )
    return inferred_types.fillna({"inferred_type": "string", "value_count": 0})


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("byte_offset") != 0) & ~is_blank(col("line_text")))


def _explode_fields(lines: DataFrame) -> DataFrame:
    cells = lines.select("file_name", posexplode(split("line_text", SEPARATOR)))
    return cells.select(
        "file_name", (col("pos") + 1).alias("column_position"), col("col").alias("cell")
    )


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if data_type == TIMESTAMP_NTZ:
        return parse_time(raw_value)
    return parse_id(raw_value) if data_type == LONG else raw_value
