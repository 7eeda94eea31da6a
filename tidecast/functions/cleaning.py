"""Parsing and normalising raw text columns with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text: one or two digits for day and month, a four-digit year,
# optionally followed by a space and a time of day that is ignored.
DAY_FIRST_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
DAY_FIRST_SLASH_NO_TIME = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Day-first with dashes: d-M-yyyy.
DAY_FIRST_DASH = r"^\d{1,2}-\d{1,2}-\d{4}$"
# ISO text is always year-month-day, never day first.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A plain decimal number: optional minus sign, digits, optional dot and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# The characters Java's \s matches: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def parse_day_first(col: Column | str, with_time: bool = True, with_dash: bool = True) -> Column:
    """Parse day-first order-date text leniently into a date.

    Accepts ``d/M/yyyy`` (optionally followed by a time of day, when
    ``with_time``), ``d-M-yyyy`` (when ``with_dash``) and ``yyyy-MM-dd``.
    Text is trimmed first. Any other text, an impossible calendar day, blank
    text and null give null. Each format costs one anchored ``rlike`` guard and
    one strict ``try_to_date``; the guard keeps the lenient one-or-two-digit
    day and month fields from accepting anything but the exact shape.
    """
    text = trim_ws(F.col(col) if isinstance(col, str) else col)
    slash = DAY_FIRST_SLASH if with_time else DAY_FIRST_SLASH_NO_TIME
    day_part = F.substring_index(text, " ", 1) if with_time else text
    out = F.when(text.rlike(slash), F.try_to_date(day_part, "d/M/yyyy"))
    if with_dash:
        out = out.when(text.rlike(DAY_FIRST_DASH), F.try_to_date(text, "d-M-yyyy"))
    return out.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True for null text or text holding only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_ws(c) == "")


def normalize_label(col: Column | str) -> Column:
    """Trim and upper-case a label (Unicode aware); empty text becomes null. ``NA`` stays a label."""
    cleaned = F.upper(trim_ws(col))
    return F.when(cleaned != "", cleaned)


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null so that sums and means skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def plain_decimal(col: Column | str) -> Column:
    """The value of text that is a plain decimal number, else null (``NA``, ``12,50``, ``-`` ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0 for a group of only nulls."""
    return F.coalesce(F.sum(col), F.lit(0.0))
