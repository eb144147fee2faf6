"""Cleaning jobs: typed scans, filters, validation, features and the weather join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import HUB_AIRPORTS
from aloft.functions.calendar import date_key as date_key_of
from aloft.functions.calendar import days_from_holiday, hour_of
from aloft.functions.labels import delay_label as label_of
from aloft.operators.filters import from_airports, operated
from aloft.operators.joins import daily_mean_weather, join_weather
from aloft.operators.validation import flight_quarantine, weather_quarantine
from aloft.plans import base
from aloft.plans.base import FLIGHT_SCAN_SQL_CTE, JOIN_SQL_CTE, WEATHER_SCAN_SQL_CTE

_SCAN_COLUMNS = ("year, month, day_of_month, day_of_week, crs_dep_time, dep_delay, origin, distance, "
                 "cancelled, source_file, loaded_at")
_FEATURE_COLUMNS = ("origin, flight_date, year, dep_delay, month, day_of_month, day_of_week, dep_hour, "
                    "distance, days_from_holiday")
_HUBS_SQL = ", ".join(f"'{h}'" for h in HUB_AIRPORTS)


def flight_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header flight line, fields bound by position and typed leniently."""
    return base.flight_scan(spark, tables_dir)


FLIGHT_CSV_SCAN_SQL = f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT {_SCAN_COLUMNS} FROM flight_scan"


def weather_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header weather line, fields bound by position and typed leniently."""
    return base.weather_scan(spark, tables_dir)


WEATHER_CSV_SCAN_SQL = (f"WITH {WEATHER_SCAN_SQL_CTE} SELECT obs_date, awnd, prcp, snow, tmax, tmin, "
                        "airport_code, loaded_at FROM weather_scan")


def operated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight lines whose cancelled flag is exactly '0'."""
    return operated(base.flight_scan(spark, tables_dir))


OPERATED_FLIGHTS_SQL = f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT {_SCAN_COLUMNS} FROM flight_scan WHERE cancelled = '0'"


def hub_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated flights whose origin is exactly one of the five hubs."""
    return from_airports(operated(base.flight_scan(spark, tables_dir)), HUB_AIRPORTS)


HUB_FLIGHTS_SQL = (f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT {_SCAN_COLUMNS} FROM flight_scan "
                   f"WHERE cancelled = '0' AND origin IN ({_HUBS_SQL})")


def flight_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: operated hub lines that cannot become features, with the first reason."""
    return flight_quarantine(base.hub_rows(spark, tables_dir))


FLIGHT_ROW_VALIDATION_SQL = (f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT source_file, loaded_at, origin, reason "
                             "FROM checked_rows WHERE reason IS NOT NULL")


def weather_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: weather lines whose date or measurements cannot be read, with the first reason."""
    return weather_quarantine(base.weather_scan(spark, tables_dir, keep=("station", "source_file")))


WEATHER_ROW_VALIDATION_SQL = (f"WITH {WEATHER_SCAN_SQL_CTE} SELECT station, airport_code, source_file, "
                              "loaded_at, reason FROM weather_checked WHERE reason IS NOT NULL")


def flight_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid operated hub flights as six features plus delay, origin, date and year."""
    return base.flight_feature_rows(spark, tables_dir)


FLIGHT_FEATURES_SQL = f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT {_FEATURE_COLUMNS} FROM flight_features"


def weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid weather lines as the airport-day key and five measurements."""
    return base.weather_feature_rows(spark, tables_dir)


WEATHER_FEATURES_SQL = (f"WITH {WEATHER_SCAN_SQL_CTE} SELECT airport_code, obs_date, awnd, prcp, snow, "
                        "tmax, tmin FROM weather_features")


def flight_weather_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub flight with every weather row of its origin on its day (inner join)."""
    return base.joined_rows(spark, tables_dir)


FLIGHT_WEATHER_JOIN_SQL = f"WITH {JOIN_SQL_CTE} SELECT * FROM flight_weather"


def flight_weather_daily_mean_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub flight once, with its origin's weather averaged over that day's rows."""
    weather = daily_mean_weather(base.hub_weather_rows(spark, tables_dir))
    return join_weather(base.flight_feature_rows(spark, tables_dir), weather)


FLIGHT_WEATHER_DAILY_MEAN_JOIN_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE},{WEATHER_SCAN_SQL_CTE},
day_weather AS (
  SELECT airport_code, obs_date, avg(awnd) AS awnd, avg(prcp) AS prcp, avg(snow) AS snow,
         avg(tmax) AS tmax, avg(tmin) AS tmin
  FROM weather_features GROUP BY airport_code, obs_date
)
SELECT f.origin, f.flight_date, f.year, f.dep_delay, f.month, f.day_of_month, f.day_of_week, f.dep_hour,
       f.distance, f.days_from_holiday, w.awnd, w.prcp, w.snow, w.tmax, w.tmin
FROM flight_features f JOIN day_weather w ON f.origin = w.airport_code AND f.flight_date = w.obs_date"""


def departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scheduled departure times with their hour and how many lines carry them."""
    times = base.flight_scan(spark, tables_dir).where(F.col("crs_dep_time").isNotNull())
    return (times.groupBy("crs_dep_time").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("crs_dep_time", hour_of(F.col("crs_dep_time"), strict=True).alias("dep_hour"), "n_rows"))


DEPARTURE_HOUR_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT crs_dep_time, CASE WHEN crs_dep_time BETWEEN 0 AND 9999 THEN crs_dep_time // 100 END AS dep_hour,
       count(*) AS n_rows
FROM flight_scan WHERE crs_dep_time IS NOT NULL GROUP BY crs_dep_time"""


def _distinct_flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.flight_feature_rows(spark, tables_dir).select("flight_date").distinct()


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight day with its short text key as the weather files write it."""
    dates = _distinct_flight_dates(spark, tables_dir)
    return dates.select("flight_date", date_key_of(F.col("flight_date")).alias("date_key"))


DATE_KEY_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT DISTINCT flight_date, strftime(flight_date, '%-m/%-d/%y') AS date_key FROM flight_features"""


def holiday_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight day with its distance in days to the nearest listed holiday."""
    dates = _distinct_flight_dates(spark, tables_dir)
    return dates.select("flight_date", days_from_holiday(F.col("flight_date")).alias("days_from_holiday"))


HOLIDAY_DISTANCE_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT DISTINCT flight_date, CAST(days_from_holiday AS INTEGER) AS days_from_holiday FROM flight_features"""


def delay_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct departure delay with its late/on-time label and row count."""
    delays = base.flight_feature_rows(spark, tables_dir)
    return (delays.groupBy("dep_delay").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("dep_delay", label_of(F.col("dep_delay")).alias("label"), "n_rows"))


DELAY_LABEL_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT dep_delay, CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END AS label, count(*) AS n_rows
FROM flight_features GROUP BY dep_delay"""
