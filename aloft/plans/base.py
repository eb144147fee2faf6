"""Shared inputs of the jobs: typed scans, features, joins and labeled sets.

The ``*_SQL_CTE`` fragments are the same inputs in DuckDB SQL; the
reference SQL of each job is built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import (
    FLIGHT_FEATURES, FLIGHT_WEATHER_FEATURES, HOLIDAY_DISTANCE_CAP, HOLIDAYS, HUB_AIRPORTS,
    TEST_YEAR, TRAIN_YEAR,
)
from aloft.functions.labels import delay_label
from aloft.operators import features as feat
from aloft.operators.filters import hub_flights
from aloft.operators.joins import join_weather
from aloft.sources.airports import read_airports
from aloft.sources.flights import read_flight_lines, scan_flights
from aloft.sources.layouts import table_path
from aloft.sources.weather import read_weather_lines, scan_weather


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered flight lines (all text) of the folder's flight_records table."""
    return read_flight_lines(spark, table_path(tables_dir, "flight_records"))


def weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered weather lines (all text) of the folder's weather_daily table."""
    return read_weather_lines(spark, table_path(tables_dir, "weather_daily"))


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's airport list."""
    return read_airports(spark, table_path(tables_dir, "airports"))


def flight_scan(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight lines, header lines dropped; ``keep`` carries raw fields along."""
    return scan_flights(flight_lines(spark, tables_dir), keep)


def weather_scan(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed weather lines, header lines dropped; ``keep`` carries raw columns along."""
    return scan_weather(weather_lines(spark, tables_dir), keep=keep)


def hub_rows(spark: SparkSession, tables_dir: str,
             hubs: tuple[str, ...] = HUB_AIRPORTS) -> DataFrame:
    return hub_flights(flight_scan(spark, tables_dir), hubs)


def flight_feature_rows(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (),
                        hubs: tuple[str, ...] = HUB_AIRPORTS,
                        holidays: tuple[str, ...] = HOLIDAYS) -> DataFrame:
    return feat.flight_features(hub_rows(spark, tables_dir, hubs), holidays, HOLIDAY_DISTANCE_CAP, keep)


def weather_feature_rows(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return feat.weather_features(weather_scan(spark, tables_dir, keep=keep), keep=keep)


def hub_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather of the hub airports, the only rows that hub flights can join; the filter reaches the scan."""
    return weather_feature_rows(spark, tables_dir).where(F.col("airport_code").isin(list(HUB_AIRPORTS)))


def joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub flight features joined to the weather rows of their origin and day."""
    return join_weather(flight_feature_rows(spark, tables_dir), hub_weather_rows(spark, tables_dir))


def split_column(train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR):
    return (F.when(F.col("year") == train_year, F.lit("train"))
            .when(F.col("year") == test_year, F.lit("test")))


def labeled(rows: DataFrame, features: tuple[str, ...], train_year: int = TRAIN_YEAR,
            test_year: int = TEST_YEAR) -> DataFrame:
    """Keep the train and test years and label each row; the delay is not a feature."""
    return (rows.where(F.col("year").isin(train_year, test_year))
            .select(split_column(train_year, test_year).alias("split"), "origin", "flight_date",
                    delay_label(F.col("dep_delay")).alias("label"), *features))


def flight_dataset_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled flight-only train/test rows."""
    return labeled(flight_feature_rows(spark, tables_dir), FLIGHT_FEATURES)


def flight_dataset_rows_with(spark: SparkSession, tables_dir: str, raw: tuple[str, ...] = ()) -> DataFrame:
    """Labeled flight-only rows with the scheduled departure time and the raw fields named in ``raw``."""
    kept = ("crs_dep_time", *raw)
    rows = feat.flight_features(hub_flights(flight_scan(spark, tables_dir, raw)), keep=kept)
    return labeled(rows, (*FLIGHT_FEATURES, *kept))


def flight_weather_dataset_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled flight-plus-weather train/test rows."""
    return labeled(joined_rows(spark, tables_dir), FLIGHT_WEATHER_FEATURES)


def dataset_rows(spark: SparkSession, tables_dir: str, feature_set: str) -> DataFrame:
    """Labeled rows of one feature set ('flight' or 'flight_weather')."""
    if feature_set == "flight":
        return flight_dataset_rows(spark, tables_dir)
    if feature_set == "flight_weather":
        return flight_weather_dataset_rows(spark, tables_dir)
    raise ValueError(f"unknown feature set {feature_set!r}")


# ---------------------------------------------------------------------------
# The same inputs in DuckDB SQL, as common table expressions.

def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS INTEGER) END"


def _sql_double(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN try_cast({c} AS DOUBLE) END")


def _sql_short_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN "
            f"try_cast('20' || split_part({c}, '/', 3) || '-' || lpad(split_part({c}, '/', 1), 2, '0')"
            f" || '-' || lpad(split_part({c}, '/', 2), 2, '0') AS DATE) END")


def _sql_holiday_distance(d: str) -> str:
    terms = ", ".join(f"abs({d} - DATE '{h}')" for h in HOLIDAYS)
    return f"CASE WHEN {d} IS NOT NULL THEN least({HOLIDAY_DISTANCE_CAP}, {terms}) END"


_HUBS_SQL = ", ".join(f"'{h}'" for h in HUB_AIRPORTS)

FLIGHT_SCAN_SQL_CTE = f"""
flight_scan AS (
  SELECT {_sql_int('year')} AS year, {_sql_int('month')} AS month,
         {_sql_int('day_of_month')} AS day_of_month, {_sql_int('day_of_week')} AS day_of_week,
         {_sql_int('crs_dep_time')} AS crs_dep_time, {_sql_double('dep_delay')} AS dep_delay,
         origin, {_sql_double('distance')} AS distance, cancelled, source_file, loaded_at, unique_carrier,
         flight_num, tail_num, dest, {_sql_int('crs_arr_time')} AS crs_arr_time, {_sql_double('arr_delay')} AS arr_delay
  FROM flight_records WHERE year IS DISTINCT FROM 'Year'
),
hub_rows AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date
  FROM flight_scan WHERE cancelled = '0' AND origin IN ({_HUBS_SQL})
),
checked_rows AS (
  SELECT *, CASE WHEN year IS NULL THEN 'bad_year' WHEN month IS NULL THEN 'bad_month'
    WHEN day_of_month IS NULL THEN 'bad_day_of_month' WHEN day_of_week IS NULL THEN 'bad_day_of_week'
    WHEN crs_dep_time IS NULL THEN 'bad_dep_time' WHEN dep_delay IS NULL THEN 'bad_dep_delay'
    WHEN distance IS NULL THEN 'bad_distance' WHEN flight_date IS NULL THEN 'bad_date' END AS reason
  FROM hub_rows
),
flight_features AS (
  SELECT origin, flight_date, year, dep_delay, CAST(month AS DOUBLE) AS month,
         CAST(day_of_month AS DOUBLE) AS day_of_month, CAST(day_of_week AS DOUBLE) AS day_of_week,
         CAST(CASE WHEN crs_dep_time BETWEEN -999 AND 9999 THEN crs_dep_time // 100
              ELSE CAST(substring(CAST(crs_dep_time AS VARCHAR), 1, 2) AS INTEGER) END AS DOUBLE) AS dep_hour, distance,
         CAST({_sql_holiday_distance('flight_date')} AS DOUBLE) AS days_from_holiday,
         source_file, loaded_at, unique_carrier, flight_num, tail_num, dest, crs_dep_time
  FROM checked_rows WHERE reason IS NULL
)"""

WEATHER_SCAN_SQL_CTE = f"""
weather_scan AS (
  SELECT station, source_file, {_sql_short_date('obs_date')} AS obs_date,
         {_sql_double('awnd')} AS awnd, {_sql_double('prcp')} AS prcp, {_sql_double('snow')} AS snow,
         {_sql_double('tmax')} AS tmax, {_sql_double('tmin')} AS tmin, airport_code, loaded_at
  FROM weather_daily WHERE obs_date IS DISTINCT FROM 'DATE'
),
weather_checked AS (
  SELECT *, CASE WHEN obs_date IS NULL THEN 'bad_date' WHEN awnd IS NULL THEN 'bad_awnd'
    WHEN prcp IS NULL THEN 'bad_prcp' WHEN snow IS NULL THEN 'bad_snow'
    WHEN tmax IS NULL THEN 'bad_tmax' WHEN tmin IS NULL THEN 'bad_tmin' END AS reason
  FROM weather_scan
),
weather_features AS (
  SELECT airport_code, obs_date, awnd, prcp, snow, tmax, tmin, station, source_file, loaded_at
  FROM weather_checked WHERE reason IS NULL
)"""

JOIN_SQL_CTE = f"""{FLIGHT_SCAN_SQL_CTE},{WEATHER_SCAN_SQL_CTE},
flight_weather AS (
  SELECT f.origin, f.flight_date, f.year, f.dep_delay, f.month, f.day_of_month, f.day_of_week,
         f.dep_hour, f.distance, f.days_from_holiday, w.awnd, w.prcp, w.snow, w.tmax, w.tmin
  FROM flight_features f JOIN weather_features w
    ON f.origin = w.airport_code AND f.flight_date = w.obs_date
)"""

_F6 = "month, day_of_month, day_of_week, dep_hour, distance, days_from_holiday"
_W5 = "awnd, prcp, snow, tmax, tmin"

DATASETS_SQL_CTE = f"""{JOIN_SQL_CTE},
flight_dataset AS (
  SELECT CASE WHEN year = {TRAIN_YEAR} THEN 'train' ELSE 'test' END AS split, origin, flight_date,
         CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END AS label, {_F6}
  FROM flight_features WHERE year IN ({TRAIN_YEAR}, {TEST_YEAR})
),
flight_weather_dataset AS (
  SELECT CASE WHEN year = {TRAIN_YEAR} THEN 'train' ELSE 'test' END AS split, origin, flight_date,
         CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END AS label, {_F6}, {_W5}
  FROM flight_weather WHERE year IN ({TRAIN_YEAR}, {TEST_YEAR})
)"""
