"""Strict number parsing and exact arithmetic.

Spark's casts also accept padding, signs and exponents, so text is validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    regexp_extract,
    try_divide,
)

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?s:{pattern})\z")


def extract_full_match_group(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group if ``text`` fully matches ``pattern``; empty if it doesn't."""
    return regexp_extract(text, rf"\A(?s:{pattern})\z", group)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign; null on malformed input or overflow."""
    return extract_full_match_group(text, INTEGER_PATTERN).try_cast(sql_type)


def parse_decimal(text: Column, sql_type: str = "double") -> Column:
    """Parse digits with an optional fractional part; null on malformed input or overflow."""
    return extract_full_match_group(text, DECIMAL_PATTERN).try_cast(sql_type)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding down. Exact over the full 64-bit range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding up."""
    return call_function("div", value, lit(divisor)) + (value % divisor > 0).cast(
        "bigint"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
