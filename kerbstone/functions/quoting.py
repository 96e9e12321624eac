"""Quoting helpers for Spark SQL identifiers and string literals."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return col(quote_name(name))
