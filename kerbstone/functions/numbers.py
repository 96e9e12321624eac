"""Column expressions for parsing and cleaning numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import left, length, lit, nanvl, when

from kerbstone.functions.text import matches

INTEGER_PATTERN = r"-?[0-9]{1,18}"
PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
ID_PATTERN = r"[0-9]{1,18}(?:\.0)?"


def parse_id(text: Column) -> Column:
    """Parse a string like ``41`` or ``41.0`` as a bigint; return null for anything else."""
    return when(matches(text, ID_PATTERN), strip_zero_fraction(text).try_cast("bigint"))


def strip_zero_fraction(text: Column) -> Column:
    """Strip the ``.0`` that some exporters append to integers in a column containing nulls."""
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def nan_to_null(number: Column) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return nanvl(number.cast("double"), lit(None).cast("double"))


def finite_or_null(number: Column) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    number = number.cast("double")
    return when(F.abs(number) < float("inf"), number)


def money(amount: Column) -> Column:
    """Cast an amount to ``decimal(38,9)``; return null on overflow or invalid input."""
    return amount.try_cast("decimal(38,9)")
