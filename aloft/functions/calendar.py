"""Calendar features: departure hour, weather date key, holiday distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aloft.config import HOLIDAY_DISTANCE_CAP, HOLIDAYS, holiday_dates


def hour_of(hhmm: Column, strict: bool = False) -> Column:
    """Hour of a time written HHMM, its first two characters: 5 -> 0, 930 -> 9, 2400 -> 24.

    Longer numbers, which are no times, give their first two characters too
    (12345 -> 12); ``strict=True`` gives null outside 0..9999 instead.
    """
    hour = (hhmm / F.lit(100)).cast("int")
    if strict:
        return F.when(hhmm.between(0, 9999), hour)
    return F.when(hhmm.between(-999, 9999), hour).otherwise(F.substring(hhmm.cast("string"), 1, 2).cast("int"))


def minute_of_day(hhmm: Column) -> Column:
    """Minutes after midnight of a time written HHMM: 930 -> 570, 2400 -> 1440."""
    return (hhmm / F.lit(100)).cast("int") * 60 + hhmm % 100


def date_key(date: Column) -> Column:
    """Short text key of a day as the weather files write it: 2007-01-05 -> '1/5/07'."""
    return F.date_format(date, "M/d/yy")


def days_from_holiday(date: Column, holidays: tuple[str, ...] = HOLIDAYS,
                      cap: int = HOLIDAY_DISTANCE_CAP) -> Column:
    """Absolute days to the nearest listed holiday, past or future, at most ``cap``.

    The holidays are literals, so the expression is one ``least`` over
    constant dates that Catalyst folds and code-generates; a null date
    stays null.
    """
    distances = [F.abs(F.datediff(date, F.lit(h))) for h in holiday_dates(holidays)]
    return F.when(date.isNotNull(), F.least(F.lit(cap), *distances))
