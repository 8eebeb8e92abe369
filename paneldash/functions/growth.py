"""Growth expressions between two values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_rate(prev: Column, cur: Column) -> Column:
    """(cur - prev) / prev as a fraction; NULL when prev is 0 or either is NULL."""
    return F.try_divide(cur - prev, prev)


def growth_pct(start: Column, end: Column) -> Column:
    """(end - start) / start * 100; NULL when start is 0 or either is NULL."""
    return growth_rate(start, end) * F.lit(100.0)


def trend_class(c: Column) -> Column:
    """'Positive' for >= 0 (zero included), 'Negative' below, NULL stays NULL."""
    return F.when(c >= 0, F.lit("Positive")).when(c < 0, F.lit("Negative"))


def log_scale(c: Column) -> Column:
    """Base-10 logarithm, the colour scale of the map."""
    return F.log10(c)


def flag_selected(c: Column, selected: Column) -> Column:
    """True on the selected period, False elsewhere (also when none is selected)."""
    return F.coalesce(c == selected, F.lit(False))
