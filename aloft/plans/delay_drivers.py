"""Labeled sets with more causes of delay: the aircraft's previous leg, delays at the airport just before, and weather for all.

Each job adds columns to the rows of the flight-only sets, repeats kept, and
writes the train and test sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import FLIGHT_FEATURES, WEATHER_FEATURES
from aloft.operators.aircraft import ARRIVAL_FIELDS, arrivals, with_inbound_leg
from aloft.operators.joins import daily_mean_weather
from aloft.operators.recent_delays import planned_minute, recent_delays
from aloft.plans import base
from aloft.plans.tables import written_sets

INBOUND_COLUMNS = ("inbound_arr_delay", "turn_minutes")
RECENT_COLUMNS = ("recent_flights", "recent_mean_delay")
SET_COLUMNS = ("split", "origin", "flight_date", "label", *FLIGHT_FEATURES)

_SETS_SQL = f"""
numbered AS (
  SELECT row_number() OVER () AS row_id, CASE WHEN year = 2007 THEN 'train' ELSE 'test' END AS split,
         CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END AS label, * EXCLUDE (source_file, loaded_at, unique_carrier, flight_num, dest)
  FROM flight_features WHERE year IN (2007, 2008)
)"""
_MINUTES_SQL = "({0} // 100 * 60 + {0} % 100)"

INBOUND_AIRCRAFT_DATASET_SQL = f"""WITH {base.FLIGHT_SCAN_SQL_CTE}, {_SETS_SQL},
dated AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS leg_date
  FROM flight_scan WHERE cancelled = '0' AND tail_num <> ''
),
legs AS (
  SELECT tail_num, dest, crs_arr_time, arr_delay,
         leg_date + CASE WHEN crs_arr_time < crs_dep_time THEN 1 ELSE 0 END AS arrival_date
  FROM dated WHERE leg_date IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL AND arr_delay IS NOT NULL
),
ranked AS (
  SELECT f.*, l.arr_delay AS inbound_arr_delay, l.crs_arr_time, row_number() OVER (
           PARTITION BY row_id ORDER BY l.crs_arr_time DESC NULLS LAST, l.arr_delay DESC NULLS LAST) AS rn
  FROM numbered f LEFT JOIN legs l ON f.tail_num = l.tail_num AND f.origin = l.dest AND f.flight_date = l.arrival_date
    AND l.crs_arr_time <= f.crs_dep_time
)
SELECT {", ".join(SET_COLUMNS)}, inbound_arr_delay,
       {_MINUTES_SQL.format('crs_dep_time')} - {_MINUTES_SQL.format('crs_arr_time')} AS turn_minutes
FROM ranked WHERE rn = 1"""


def add_inbound_aircraft(flights: DataFrame, tables_dir: str) -> DataFrame:
    """Add the latest earlier arrival that day of each flight's aircraft; needs ``tail_num`` and ``crs_dep_time``."""
    return with_inbound_leg(flights, arrivals(base.flight_scan(flights.sparkSession, tables_dir, ARRIVAL_FIELDS)))


def inbound_aircraft_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled sets with how late each flight's aircraft arrived on its previous leg, a main cause of late departures."""
    flights = base.flight_dataset_rows_with(spark, tables_dir, ("tail_num",))
    rows = add_inbound_aircraft(flights, tables_dir).select(*SET_COLUMNS, *INBOUND_COLUMNS)
    return written_sets(rows, tables_dir, "inbound_aircraft")


RECENT_HUB_DELAY_DATASET_SQL = f"""WITH {base.FLIGHT_SCAN_SQL_CTE}, {_SETS_SQL},
departures AS (
  SELECT origin, dep_delay, date_diff('day', DATE '1970-01-01', flight_date) * 1440
           + {_MINUTES_SQL.format('crs_dep_time')} AS planned
  FROM flight_features WHERE crs_dep_time BETWEEN 0 AND 2400
),
minutes AS (SELECT DISTINCT origin, planned FROM departures),
answers AS (
  SELECT m.origin, m.planned, count(*) AS n, avg(d.dep_delay) AS mean
  FROM minutes m JOIN departures d ON m.origin = d.origin AND d.planned < m.planned
    AND d.planned + d.dep_delay <= m.planned AND d.planned + d.dep_delay >= m.planned - 120
  GROUP BY m.origin, m.planned
)
SELECT {", ".join("f." + c for c in SET_COLUMNS)}, CAST(coalesce(a.n, 0) AS BIGINT) AS recent_flights,
       a.mean AS recent_mean_delay
FROM numbered f LEFT JOIN answers a ON f.origin = a.origin AND f.crs_dep_time BETWEEN 0 AND 2400
  AND a.planned = date_diff('day', DATE '1970-01-01', f.flight_date) * 1440 + {_MINUTES_SQL.format('f.crs_dep_time')}"""


def add_recent_delays(flights: DataFrame, tables_dir: str) -> DataFrame:
    """Add the delays of the departures that had left the same airport just before; needs ``crs_dep_time``."""
    planned = planned_minute(F.col("flight_date"), F.col("crs_dep_time")).alias("planned")
    departures = base.flight_feature_rows(flights.sparkSession, tables_dir, keep=("crs_dep_time",))
    recent = recent_delays(departures.select("origin", planned, "dep_delay"))
    return flights.select("*", planned).join(recent, ["origin", "planned"], "left").select(
        *flights.columns, F.coalesce("recent_flights", F.lit(0)).alias("recent_flights"), "recent_mean_delay")


def recent_hub_delay_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled sets with how late flights were leaving the same airport just before, as far as known by then."""
    flights = base.flight_dataset_rows_with(spark, tables_dir)
    rows = add_recent_delays(flights, tables_dir).select(*SET_COLUMNS, *RECENT_COLUMNS)
    return written_sets(rows, tables_dir, "recent_hub_delay")


EARTH_RADIUS_KM = 6371.0
_DISTANCE_SQL = (f"2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) "
                 "* cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))")

FLIGHT_NEAREST_WEATHER_DATASET_SQL = f"""WITH {base.FLIGHT_SCAN_SQL_CTE}, {base.WEATHER_SCAN_SQL_CTE}, {_SETS_SQL},
means AS (
  SELECT airport_code, obs_date, avg(awnd) AS awnd, avg(prcp) AS prcp, avg(snow) AS snow, avg(tmax) AS tmax, avg(tmin) AS tmin
  FROM weather_features WHERE airport_code IS NOT NULL GROUP BY airport_code, obs_date
),
options AS (
  SELECT DISTINCT f.origin, f.flight_date, m.*, 0.0 AS distance_km FROM numbered f JOIN means m
    ON f.origin = m.airport_code AND f.flight_date = m.obs_date
  UNION ALL
  SELECT DISTINCT f.origin, f.flight_date, m.*, {_DISTANCE_SQL} FROM numbered f JOIN airports a ON a.airport_code = f.origin
    JOIN means m ON f.flight_date = m.obs_date AND m.airport_code <> f.origin JOIN airports b ON b.airport_code = m.airport_code
),
nearest AS (
  SELECT * FROM options QUALIFY row_number() OVER (PARTITION BY origin, flight_date
    ORDER BY airport_code <> origin, distance_km, airport_code) = 1
)
SELECT {", ".join("f." + c for c in SET_COLUMNS)}, awnd, prcp, snow, tmax, tmin, airport_code AS weather_airport, distance_km
FROM numbered f LEFT JOIN nearest n ON f.origin = n.origin AND f.flight_date = n.flight_date"""


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance between two places given in degrees."""
    def half_sine(low: str, high: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(high) - F.col(low)) / 2), 2)

    chord = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def nearest_weather(days: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Weather of each ``(origin, flight_date)``: the origin's own, else that of the nearest listed airport that has any.

    ``weather`` has one row per airport and day.  Only days without own weather
    are compared with other airports, each with those of its day, so the work grows with the calendar and the airport list.
    """
    own = days.join(weather, (days["origin"] == weather["airport_code"]) & (days["flight_date"] == weather["obs_date"]), "left") \
        .select("origin", "flight_date", *WEATHER_FEATURES, F.col("airport_code").alias("weather_airport"))
    places = airports.select("airport_code", "lat", "lon")
    missing = own.where("weather_airport is null").select("origin", "flight_date").join(
        places.withColumnsRenamed({"airport_code": "origin", "lat": "from_lat", "lon": "from_lon"}), "origin")
    others = weather.join(places, "airport_code").withColumnRenamed("obs_date", "flight_date")
    best = missing.join(others, "flight_date").groupBy("origin", "flight_date").agg(F.min(F.struct(
        great_circle_km("from_lat", "from_lon", "lat", "lon").alias("distance_km"), F.col("airport_code").alias("weather_airport"),
        *WEATHER_FEATURES)).alias("best")).select("origin", "flight_date", "best.*")
    return own.where("weather_airport is not null").withColumn("distance_km", F.lit(0.0)).unionByName(best)


def add_nearest_weather(flights: DataFrame, tables_dir: str) -> DataFrame:
    """Add the weather of each flight's origin or the nearest airport that has any that day."""
    spark = flights.sparkSession
    weather = daily_mean_weather(base.weather_feature_rows(spark, tables_dir))
    found = nearest_weather(flights.select("origin", "flight_date").distinct(), weather, base.airports(spark, tables_dir))
    return flights.join(found, ["origin", "flight_date"], "left").select(
        *flights.columns, *WEATHER_FEATURES, "weather_airport", "distance_km")


def flight_nearest_weather_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled sets with weather in which no flight is lost for lack of weather at its own airport."""
    return written_sets(add_nearest_weather(base.flight_dataset_rows(spark, tables_dir), tables_dir).select(
        *SET_COLUMNS, *WEATHER_FEATURES, "weather_airport", "distance_km"), tables_dir, "flight_nearest_weather")


def driver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight-only rows with the columns of all three sets side by side."""
    flights = base.flight_dataset_rows_with(spark, tables_dir, ("tail_num",))
    for add in (add_inbound_aircraft, add_recent_delays, add_nearest_weather):
        flights = add(flights, tables_dir)
    return flights.select(*SET_COLUMNS, *WEATHER_FEATURES, *INBOUND_COLUMNS, *RECENT_COLUMNS)
