"""Row validation: the first reason a line cannot become features.

Validation never fails a job.  Each kept line gets ``reason`` null when it
is valid, else the first failing check; features are the rows with no
reason and the quarantine table is the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.functions.parsing import calendar_date

# Checks on typed flight rows, in the order they are reported.
FLIGHT_CHECKS: tuple[tuple[str, str], ...] = (
    ("bad_year", "year"),
    ("bad_month", "month"),
    ("bad_day_of_month", "day_of_month"),
    ("bad_day_of_week", "day_of_week"),
    ("bad_dep_time", "crs_dep_time"),
    ("bad_dep_delay", "dep_delay"),
    ("bad_distance", "distance"),
)

# Checks on typed weather rows, in the order they are reported.
WEATHER_CHECKS: tuple[tuple[str, str], ...] = (
    ("bad_date", "obs_date"),
    ("bad_awnd", "awnd"),
    ("bad_prcp", "prcp"),
    ("bad_snow", "snow"),
    ("bad_tmax", "tmax"),
    ("bad_tmin", "tmin"),
)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def flight_reason(date_col: Column | None = None) -> Column:
    """Reason a typed flight row is invalid, or null.

    ``bad_date`` covers year-month-day combinations that are no calendar
    date (February 30, day 0).
    """
    date = date_col if date_col is not None else calendar_date(
        F.col("year"), F.col("month"), F.col("day_of_month"))
    checks = [(F.col(c).isNull(), r) for r, c in FLIGHT_CHECKS]
    checks.append((date.isNull(), "bad_date"))
    return _first_failure(checks)


def weather_reason() -> Column:
    """Reason a typed weather row is invalid, or null.  Airport codes are not checked."""
    return _first_failure([(F.col(c).isNull(), r) for r, c in WEATHER_CHECKS])


def with_flight_reason(flights: DataFrame) -> DataFrame:
    """Typed flight rows plus ``flight_date`` and ``reason``."""
    date = calendar_date(F.col("year"), F.col("month"), F.col("day_of_month"))
    return flights.withColumn("flight_date", date).withColumn("reason", flight_reason(F.col("flight_date")))


def flight_quarantine(flights: DataFrame) -> DataFrame:
    """Invalid kept flight rows with their reason."""
    return (with_flight_reason(flights).where(F.col("reason").isNotNull())
            .select("source_file", "loaded_at", "origin", "reason"))


def weather_quarantine(weather: DataFrame) -> DataFrame:
    """Invalid weather rows with their reason (``weather`` must carry station and source_file)."""
    return (weather.withColumn("reason", weather_reason()).where(F.col("reason").isNotNull())
            .select("station", "airport_code", "source_file", "loaded_at", "reason"))
