"""Flight and weather feature rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.config import HOLIDAY_DISTANCE_CAP, HOLIDAYS, WEATHER_FEATURES
from aloft.functions.calendar import days_from_holiday, hour_of
from aloft.operators.validation import weather_reason, with_flight_reason

FLIGHT_FEATURE_COLUMNS = (
    "origin", "flight_date", "year", "dep_delay", "month", "day_of_month", "day_of_week",
    "dep_hour", "distance", "days_from_holiday",
)


def feature_columns(holidays: tuple[str, ...] = HOLIDAYS, cap: int = HOLIDAY_DISTANCE_CAP) -> list[Column]:
    """The columns of ``FLIGHT_FEATURE_COLUMNS`` from a typed flight row with its ``flight_date``."""
    return [
        *[F.col(c) for c in ("origin", "flight_date", "year", "dep_delay")],
        *[F.col(c).cast("double").alias(c) for c in ("month", "day_of_month", "day_of_week")],
        hour_of(F.col("crs_dep_time")).cast("double").alias("dep_hour"),
        F.col("distance"),
        days_from_holiday(F.col("flight_date"), holidays, cap).cast("double").alias("days_from_holiday"),
    ]


def flight_features(hub_rows: DataFrame, holidays: tuple[str, ...] = HOLIDAYS,
                    cap: int = HOLIDAY_DISTANCE_CAP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid operated hub flights as the six features plus delay, origin and date.

    ``day_of_week`` is taken as delivered, never derived from the date;
    ``dep_hour`` is the first two characters of the scheduled HHMM time.
    Invalid rows are left out (see ``flight_quarantine``).  ``keep`` carries
    extra columns (such as ``loaded_at``) through.
    """
    valid = with_flight_reason(hub_rows).where(F.col("reason").isNull())
    return valid.select(*feature_columns(holidays, cap), *[F.col(c) for c in keep])


def weather_features(weather_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid weather rows: airport-day key and the five measurements, nothing deduplicated."""
    valid = weather_rows.where(weather_reason().isNull())
    return valid.select("airport_code", "obs_date", *WEATHER_FEATURES, *[F.col(c) for c in keep])
