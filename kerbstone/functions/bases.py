"""Column expressions for for-hire vehicle base numbers, such as ``B02884``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    repeat,
    substr,
    trim,
    when,
)

from kerbstone.functions.text import matches

BASE_DIGITS_PATTERN = r"[+-]?[0-9]{1,18}"
MISSING_BASE_ID = "n/0"


def canonical_base(text: Column) -> Column:
    """Trim and uppercase a base number; return null unless it is ``B`` plus five digits."""
    trimmed = trim(text)
    return when(
        matches(trimmed, "[Bb][0-9]{5}"), concat(lit("B"), trimmed.substr(2, 5))
    )


def base_id(text: Column) -> Column:
    """Encode a base number as a prefix letter and at least three characters of hexadecimal.

    The prefix is ``s`` for multiples of 7, else ``a`` for multiples of 3, else ``e``, so
    ``B00021`` becomes ``s/015``. Text without a number after its first character becomes ``n/0``.
    """
    digits = trim(substr(text, lit(2)))
    number = when(matches(digits, BASE_DIGITS_PATTERN), digits.try_cast("bigint"))
    prefix = when(number % 7 == 0, "s/").when(number % 3 == 0, "a/").otherwise("e/")
    sign = when(number < 0, "-").otherwise("")
    hex_digits = lower(F.hex(F.abs(number)))
    padding = repeat(lit("0"), 3 - length(sign) - length(hex_digits))
    return coalesce(concat(prefix, sign, padding, hex_digits), lit(MISSING_BASE_ID))


def base_id_rule(text: str | None) -> str:
    """Compute :func:`base_id` in plain Python, as an example of a user-defined rule."""
    match = re.fullmatch(f". *({BASE_DIGITS_PATTERN}) *", text or "", re.DOTALL)
    if not match:
        return MISSING_BASE_ID
    number = int(match[1])
    prefix = "s" if number % 7 == 0 else "a" if number % 3 == 0 else "e"
    return f"{prefix}/{number:03x}"
