"""Recovery of hub flights that cleaning leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.config import HUB_AIRPORTS
from aloft.operators.repair import REPAIR_FIELDS, repaired_flight_features, usual_distances
from aloft.plans import base


def flight_line_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub flights recovered from lines that the filters and the validation throw away, with what was repaired."""
    flights = base.flight_scan(spark, tables_dir, keep=REPAIR_FIELDS)
    return repaired_flight_features(flights, usual_distances(flights))


_HUBS_SQL = ", ".join(f"'{h}'" for h in HUB_AIRPORTS)
_CLEAN = "upper(trim({}, ' '))".format
_INTS = ", ".join(f"{base._sql_int(c)} AS {c}" for c in ("year", "month", "day_of_month", "day_of_week", "crs_dep_time"))
_DOUBLES = ", ".join(f"{base._sql_double(c)} AS {c}" for c in (
    "dep_delay", "distance", "arr_delay", "actual_elapsed_time", "crs_elapsed_time"))

FLIGHT_LINE_REPAIR_SQL = f"""
WITH typed AS (
  SELECT {_INTS}, {_DOUBLES}, origin AS old_origin, {_CLEAN('origin')} AS origin, {_CLEAN('dest')} AS dest,
         cancelled AS old_cancelled, trim(cancelled, ' ') AS cancelled
  FROM flight_records WHERE year IS DISTINCT FROM 'Year'
),
dated AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date,
         coalesce({base._sql_double('cancelled')} = 0, false) AS operated
  FROM typed
),
counted AS (
  SELECT origin, dest, distance, row_number() OVER (PARTITION BY origin, dest ORDER BY count(*) DESC, distance) AS place
  FROM typed WHERE origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL GROUP BY origin, dest, distance
),
repaired AS (
  SELECT d.origin, flight_date, year, coalesce(dep_delay, arr_delay - actual_elapsed_time + crs_elapsed_time) AS dep_delay,
         month, day_of_month, coalesce(day_of_week, isodow(flight_date)) AS day_of_week, crs_dep_time,
         coalesce(d.distance, c.distance) AS distance,
         list_filter([CASE WHEN old_origin <> d.origin THEN 'origin' END, CASE WHEN old_cancelled <> '0' THEN 'cancelled' END,
                      CASE WHEN day_of_week IS NULL THEN 'day_of_week' END, CASE WHEN dep_delay IS NULL THEN 'dep_delay' END,
                      CASE WHEN d.distance IS NULL THEN 'distance' END], lambda x: x IS NOT NULL) AS repairs
  FROM dated d LEFT JOIN counted c ON d.origin = c.origin AND d.dest = c.dest AND c.place = 1
  WHERE operated AND d.origin IN ({_HUBS_SQL})
)
SELECT origin, flight_date, year, dep_delay, CAST(month AS DOUBLE) AS month, CAST(day_of_month AS DOUBLE) AS day_of_month,
       CAST(day_of_week AS DOUBLE) AS day_of_week,
       CAST(substring(CASE WHEN crs_dep_time BETWEEN -999 AND 9999 THEN printf('%04d', crs_dep_time)
            ELSE CAST(crs_dep_time AS VARCHAR) END, 1, 2) AS DOUBLE) AS dep_hour,
       distance, CAST({base._sql_holiday_distance('flight_date')} AS DOUBLE) AS days_from_holiday, repairs
FROM repaired
WHERE len(repairs) > 0 AND flight_date IS NOT NULL AND crs_dep_time IS NOT NULL AND dep_delay IS NOT NULL AND distance IS NOT NULL"""
