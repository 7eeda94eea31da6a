"""Display strings for KPI cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(col: Column | str) -> Column:
    """``$`` then the value rounded to whole units with comma separators, e.g. ``$-1,234``."""
    return F.concat(F.lit("$"), F.format_number(col, 0))


def percent_text(col: Column | str) -> Column:
    """The value with one decimal, then ``%``, e.g. ``12.4%``."""
    return F.format_string("%.1f%%", col)
