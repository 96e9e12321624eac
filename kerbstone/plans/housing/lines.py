"""Parsing, validation, filtering and deduplication of housing file lines."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    expr,
    lit,
    lower,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField

from kerbstone.functions.numbers import PLAIN_NUMBER_PATTERN
from kerbstone.functions.text import NULL_MARKERS, matches, split_fields
from kerbstone.operators.cleaning import drop_incomplete
from kerbstone.plans.housing.datasets import (
    DATASET_KINDS,
    MUNICIPALITY,
    SALES,
    DatasetKind,
    add_file_metadata,
)
from kerbstone.schemas import DOUBLE
from kerbstone.sources.archives import block_lines

SEPARATOR = ";"

# The provider's codes for a house and for a private sale.
HOUSE_PARCEL_NATURE = "200"
PRIVATE_SALE = "VENTEIMMEUB"

# The columns that uniquely identify a line. Lines not loaded from an archive have no archive_name.
LINE_KEY_COLUMNS = ("archive_name", "source_file", "source_row")


def validate_blocks(blocks: DataFrame, kind: DatasetKind) -> DataFrame:
    """Split the lines of archive members into ``fields``, adding file metadata and a ``fault``.

    ``fault`` is null for valid lines. Otherwise it is the first failed check: ``field_count``
    (differs from the header), ``missing_field`` or ``bad_figure`` (a malformed number like ``<5``).

    Headers are matched case-insensitively to column names with their underscores removed:
    ``NISCode`` maps to ``nis_code``. File names and headers are parsed once per block, not per line.
    """
    header = split(lower("header"), SEPARATOR)
    header_names = lit(
        [field.name.replace("_", "") for field in _get_file_columns(kind)]
    )
    indices = transform(
        header_names, lambda name: array_position(header, name).cast("int") - 1
    )
    indexed_blocks = add_file_metadata(blocks, "member_name").withColumns(
        {"width": size(header), "places": indices}
    )
    numeric_values = (
        raw_value
        for field, raw_value in _iter_raw_fields(kind)
        if field.dataType == DOUBLE
    )
    all_numeric = reduce(
        operator.and_,
        (matches(raw_value, PLAIN_NUMBER_PATTERN) for raw_value in numeric_values),
    )
    fault = (
        when(size("fields") != col("width"), "field_count")
        .when(arrays_overlap("fields", lit(list(NULL_MARKERS))), "missing_field")
        .when(~coalesce(all_numeric, lit(False)), "bad_figure")
    )
    lines = block_lines(indexed_blocks).withColumn(
        "fields", split_fields(col("line_text"), SEPARATOR)
    )
    return lines.withColumn("fault", fault)


def parse_blocks(blocks: DataFrame, kind: DatasetKind) -> DataFrame:
    """Parse lines that pass :func:`validate_blocks` into typed columns. Missing columns are null."""
    typed_cols = (
        raw_value.try_cast(field.dataType).alias(field.name)
        for field, raw_value in _iter_raw_fields(kind)
    )
    valid_lines = validate_blocks(blocks, kind).filter(col("fault").isNull())
    return valid_lines.withColumnRenamed("member_name", "source_file").select(
        *LINE_KEY_COLUMNS, *typed_cols, "dataset", "quarter_end"
    )


def filter_complete_lines(lines: DataFrame, kind: DatasetKind) -> DataFrame:
    """Drop parsed lines with any null or NaN, and add ``dataset`` and ``quarter_end``."""
    return add_file_metadata(drop_incomplete(lines, kind.columns.names))


def is_comparable(kind: DatasetKind) -> Column:
    """Return a predicate for the lines used in the ratio: private house sales and all leases."""
    if kind is not SALES:
        return lit(True)
    return (col("parcel_nature") == HOUSE_PARCEL_NATURE) & (
        col("transaction_type") == PRIVATE_SALE
    )


def filter_usable_lines(lines: DataFrame, kind: DatasetKind) -> DataFrame:
    """Return the complete, comparable lines, as stored in the warehouse. Duplicates are kept."""
    return filter_complete_lines(lines.filter(is_comparable(kind)), kind)


def belongs_to_dataset(dataset: str) -> Column:
    """Return a ``source_file`` predicate for ``dataset`` that lets scans skip row groups."""
    return col("source_file").startswith(f"{dataset}_")


def filter_municipal_lines(
    lines: DataFrame, nis_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the municipality-level lines, optionally restricted to ``nis_codes``."""
    is_sale, is_lease = (
        belongs_to_dataset(kind.dataset(MUNICIPALITY)) for kind in DATASET_KINDS
    )
    lines = lines.filter(is_sale | is_lease)
    return (
        lines
        if nis_codes is None
        else lines.filter(col("nis_code").isin(list(nis_codes)))
    )


def get_line_key_columns(lines: DataFrame) -> list[str]:
    """Return the columns of ``lines`` that uniquely identify a source line across reloads."""
    return [name for name in LINE_KEY_COLUMNS if name in lines.columns]


def deduplicate_reloads(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and ``columns``, dropping duplicates caused by reloading a file.

    Identical lines within one file are both kept. Only the selected columns are shuffled.
    """
    return lines.select(*get_line_key_columns(lines), *columns).distinct()


def _get_file_columns(kind: DatasetKind) -> list[StructField]:
    return [field for field in kind.columns if field.name not in LINE_KEY_COLUMNS]


def _iter_raw_fields(kind: DatasetKind) -> Iterator[tuple[StructField, Column]]:
    """Yield each file column's schema field and its raw string value in a validated line."""
    for index, field in enumerate(_get_file_columns(kind)):
        yield field, expr(f"get(fields, places[{index}])")
