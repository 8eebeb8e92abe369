"""Column expressions that turn delivered text into numbers.

Bad text gives NULL instead of an error: every cast is a ``try_cast`` behind a
decimal pattern, so ANSI mode never raises on a malformed line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paneldash.functions.text import unicode_trim

# Plain decimal or exponent notation: optional sign, digits with an optional
# point, optional exponent. Hex, NaN, Inf, '..' and grouped digits do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_decimal(c: Column) -> Column:
    """Finite double from decimal text, else NULL."""
    number = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    # The remainder by infinity is the number itself, or NaN when that is infinite.
    return F.nanvl(number % F.lit(float("inf")), F.lit(None).cast("double"))


def parse_period(text: Column) -> Column:
    """Year as int: trimmed decimal text that is a whole number, else NULL."""
    number = parse_decimal(unicode_trim(text))
    return F.when((number == F.floor(number)) & number.between(_INT_MIN, _INT_MAX),
                  number.cast("int"))


def parse_measure(text: Column, thousands: str = ",") -> Column:
    """Double from text after deleting every ``thousands`` mark and trimming.

    Every mark is deleted, so a decimal comma is read as grouping: '90,5' is 905.
    """
    stripped = F.replace(text, F.lit(thousands), F.lit("")) if thousands else text
    return parse_decimal(unicode_trim(stripped))
