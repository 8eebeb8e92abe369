"""Report-label expressions: dollars, percentages and growth classes.

Each label depends on its own row only and is kept beside the number it
describes; sorting is always done on the number. Rounding is half to even on
the decimal value (``bround``), and ``format_number`` writes comma groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRILLION = 1e12
BILLION = 1e9


def format_currency(c: Column, divisor: float = 1.0, suffix: str = "", digits: int = 2,
                    big_mark: str = ",") -> Column:
    """'$' + value / divisor rounded half to even to ``digits`` places, grouped
    by ``big_mark``, then ``suffix``. NULL stays NULL."""
    scaled = c / F.lit(divisor) if divisor != 1.0 else c
    text = F.format_number(F.bround(scaled, digits), digits)
    if big_mark != ",":
        text = F.replace(text, F.lit(","), F.lit(big_mark))
    return F.concat(F.lit("$"), text, F.lit(suffix))


def dollars_trillions(c: Column) -> Column:
    """Headline style: '$87.75 T'."""
    return format_currency(c, TRILLION, " T", 2)


def dollars_billions(c: Column) -> Column:
    """Map style: '$1,250.00 B'."""
    return format_currency(c, BILLION, " B", 2)


def dollars_units(c: Column) -> Column:
    """Table style: whole dollars grouped by single spaces, '$1 250'."""
    return format_currency(c, 1.0, "", 0, big_mark=" ")


def percent_label(c: Column, scale: float = 100.0, digits: int = 1) -> Column:
    """c * scale rounded half to even, comma groups, fixed decimals, then '%'."""
    return F.concat(F.format_number(F.bround(c * F.lit(scale), digits), digits), F.lit("%"))


def growth_card_label(c: Column) -> Column:
    """Growth card text: one decimal at most, no grouping, then ' %'; 'N/A' for NULL.

    '1150 %', '-25 %', '12.3 %'. A value that rounds to zero is written '0 %'.
    """
    r = F.bround(c, 1)
    number = F.when(r == 0, F.lit("0")).otherwise(F.call_function("format_number", r, F.lit("0.#")))
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(number, F.lit(" %")))
