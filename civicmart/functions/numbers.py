"""Numeric parsing helpers and the warehouse's three rounding rules.

The rules are not interchangeable: survey metrics use exact half-up rounding, rates use
half-even rounding in binary floating point, and monetary amounts are truncated.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.schemas import FIGURE_TYPE

# Spark's casts also accept tabs, exponents and extra decimal places, so validate the text first.
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]{1,6})? *"

_BIGINT_LIMIT = 2.0**63


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and space padding; null if invalid or on overflow."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with up to six places; null for text such as ``(NA)`` or ``1,234.5``."""
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast(FIGURE_TYPE))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers with exact half-up rounding to two places, e.g. 29/200 is 0.15."""
    quotient = F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(quotient, 2).cast("decimal(12,2)")


def round_half_even(value: Column) -> Column:
    """Round a double to two places by scaling by 100, rounding half to even and scaling back.

    ``bround`` rounds the decimal representation instead, so its results differ near ties.
    """
    return F.rint(value * 100) / 100


def truncate(value: Column) -> Column:
    """Truncate a double toward zero to a bigint; null if non-finite or out of range."""
    return F.nullif(value, F.lit(_BIGINT_LIMIT)).try_cast("bigint")


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the given bounds. The value must not be null."""
    return F.greatest(F.least(value, F.lit(upper)), F.lit(lower))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)
