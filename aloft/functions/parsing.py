"""Lenient text parsing: bad text becomes null, never an error.

Spark runs in ANSI mode, where ``cast('NA' as double)`` fails the job.  The
rules here first check the text's shape, then use ``try_cast`` so that
values out of range also become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an integer: optional minus sign and digits, no blanks.
INT_TEXT = r"^-?[0-9]+\z"
# Text accepted as a finite decimal number: optional sign, digits with an
# optional fraction (or a bare fraction); no exponent, no NaN/Infinity.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Text accepted as a short date: month/day/two-digit year.
SHORT_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"


def parse_int(text: Column) -> Column:
    """Optional minus sign and digits as INT; any other text (or overflow) is null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Finite decimal text as DOUBLE; NA, NaN, blanks, other text and numbers out of range are null."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def parse_short_date(text: Column) -> Column:
    """``M/d/yy`` with or without leading zeros; ``yy`` means 20yy; impossible dates give null."""
    return F.when(text.rlike(SHORT_DATE_TEXT), F.try_to_date(text, "M/d/yy"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year-month-day, or null when it is no real calendar date."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
