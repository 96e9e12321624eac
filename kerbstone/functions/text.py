"""Column expressions for string and binary data."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    is_valid_utf8,
    length,
    lit,
    replace,
    rpad,
    split,
    trim,
    try_url_decode,
    try_validate_utf8,
    when,
)

from kerbstone.functions.evaluation import evaluate_once

# Strings that the data providers use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Strings that spreadsheets and DataFrame libraries use for missing values.
EXPORT_NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike with ``$``, a trailing newline is a mismatch."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_missing_text(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Check whether the string is null or exactly one of ``null_markers``."""
    return text.isNull() | text.isin(*null_markers)


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return trim(text) == ""


def split_fields(line: Column, separator: str) -> Column:
    """Split the line on ``separator``, evaluating only once. Select it as a top-level column."""
    return evaluate_once(split(line, re.escape(separator)))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points without truncating. Treat null as empty."""
    text = coalesce(text, lit(""))
    return rpad(text, greatest(length(text), lit(width)), " ")


def is_invalid_utf8(data: Column) -> Column:
    """Check whether a binary value is non-null and not valid UTF-8."""
    return data.isNotNull() & ~is_valid_utf8(data.cast("string"))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8; return null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a URI path, preserving plus signs and malformed escapes."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def source_file_name() -> Column:
    """Return the source file name for each row of a file scan."""
    return percent_decode(col("_metadata.file_name"))
