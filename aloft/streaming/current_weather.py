"""One current row per hub flight with its origin's weather, while flights and weather keep arriving.

Flight and weather lines are read as one stream.  Each batch first updates two
keyed tables: the latest line per flight, and the latest weather row per station
and day.  Both keep the greatest line, so the order of arrival, repeats and
replays don't matter.  Then the rows of all flights of the airport-days that the
batch touched are worked out anew from these tables and written with a new
version, weather that came late or was corrected included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import FLIGHT_FEATURES, HUB_AIRPORTS, WEATHER_FEATURES
from aloft.functions.labels import delay_label
from aloft.functions.parsing import calendar_date, parse_int
from aloft.operators.features import FLIGHT_FEATURE_COLUMNS, flight_features, weather_features
from aloft.operators.filters import from_airports, operated
from aloft.operators.joins import daily_mean_weather
from aloft.operators.validation import with_flight_reason
from aloft.plans import base
from aloft.session import path_exists, stable_name, work_path
from aloft.sources.flights import flight_field, is_flight_header, scan_flights
from aloft.sources.layouts import FLIGHT_LINE_SCHEMA, WEATHER_LINE_SCHEMA, table_path
from aloft.sources.weather import scan_weather
from aloft.streaming.jobs import WEATHER_KEYS, WEATHER_ORDER, merge_weather, read_weather_table
from aloft.streaming.runner import batch_folder, latest_per_key, run_available
from aloft.streaming.sources import flight_line_stream, weather_line_stream

FLIGHT_KEYS = ("flight_date", "unique_carrier", "flight_num", "origin", "dest", "crs_dep_time")
# Of several lines of one flight the greatest in these raw fields is current, nulls lowest.
LINE_ORDER = ("loaded_at", "source_file", "dep_delay", "cancelled", "day_of_week", "distance")
VALUE_COLUMNS = ("dep_delay", "label", *FLIGHT_FEATURES, *WEATHER_FEATURES)
# The tables are partitioned by month, so that a batch reads only the months it touches.
MONTH = "flight_month"


def identified_flights(lines: DataFrame, hubs: tuple[str, ...] = HUB_AIRPORTS) -> DataFrame:
    """Delivered lines of hub flights with a complete key: the key, and the raw fields of ``LINE_ORDER``."""
    def field(name: str):
        return flight_field(lines, name)

    date = calendar_date(*[parse_int(field(c)) for c in ("year", "month", "day_of_month")])
    keyed = lines.where(~is_flight_header(lines)).select(
        date.alias("flight_date"), *[field(c).alias(c) for c in ("unique_carrier", "flight_num", "origin", "dest")],
        parse_int(field("crs_dep_time")).alias("crs_dep_time"), "loaded_at", "source_file",
        *[field(c).alias(c) for c in LINE_ORDER[2:]])
    return from_airports(keyed, hubs).dropna(subset=list(FLIGHT_KEYS))


def month_of(date: str):
    return F.date_format(date, "yyyy-MM").alias(MONTH)


def current_lines(identified: DataFrame) -> DataFrame:
    """The current line of each flight."""
    return latest_per_key(identified, FLIGHT_KEYS, LINE_ORDER, ())


def with_weather(lines: DataFrame, weather: DataFrame) -> DataFrame:
    """Each flight's current line as features, label and mean weather, or just its key and ``valid`` false.

    A line is not valid if the flight was cancelled or it can't become features.

    ``lines`` are current lines (see ``current_lines``); ``weather`` has one
    row per station and day.  Without weather the five measurements are null.
    """
    # A current line as a delivered one, so that the usual scan, filters and checks apply.
    parts = {"year": F.year("flight_date"), "month": F.month("flight_date"), "day_of_month": F.dayofmonth("flight_date")}
    delivered = lines.select(*[
        (parts.get(f.name, F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType)).alias(f.name)
        for f in FLIGHT_LINE_SCHEMA])
    typed = scan_flights(delivered, keep=("unique_carrier", "flight_num", "dest"))
    extra = tuple(c for c in FLIGHT_KEYS if c not in FLIGHT_FEATURE_COLUMNS)
    features = flight_features(operated(typed), keep=extra).drop("year")
    means = daily_mean_weather(weather).withColumnsRenamed({"airport_code": "origin", "obs_date": "flight_date"})
    rows = features.join(means, ["origin", "flight_date"], "left").select(
        *FLIGHT_KEYS, "dep_delay", delay_label(F.col("dep_delay")).alias("label"), *FLIGHT_FEATURES, *WEATHER_FEATURES)
    gone = with_flight_reason(typed).where(~F.col("cancelled").eqNullSafe(F.lit("0")) | F.col("reason").isNotNull())
    return rows.withColumn("valid", F.lit(True)).unionByName(
        gone.select(*FLIGHT_KEYS, F.lit(False).alias("valid")), allowMissingColumns=True)


def current_rows(flight_lines: DataFrame, weather_lines: DataFrame) -> DataFrame:
    """The same rows as the kept table has, worked out from all delivered lines at once."""
    hub_weather = scan_weather(weather_lines, keep=("station",)).where(F.col("airport_code").isin(list(HUB_AIRPORTS)))
    weather = latest_per_key(weather_features(hub_weather, keep=("station", "loaded_at")), WEATHER_KEYS, WEATHER_ORDER, ())
    rows = with_weather(current_lines(identified_flights(flight_lines)), weather)
    return rows.where("valid").select(*FLIGHT_KEYS, *VALUE_COLUMNS)


class CurrentFlightWeather:
    """The tables behind the job, in one folder: ``lines``, ``weather`` and ``flights``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _log(self, name: str) -> DataFrame | None:
        path = f"{self.folder}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _append(self, rows: DataFrame, name: str) -> None:
        rows.select("*", month_of("flight_date")).write.partitionBy(MONTH).parquet(batch_folder(f"{self.folder}/{name}"))

    def apply(self, flight_lines: DataFrame, weather_lines: DataFrame) -> None:
        """Take in a batch of delivered lines and renew the flights of every airport-day they touch."""
        identified = identified_flights(flight_lines)
        self._append(current_lines(identified), "lines")
        scanned = scan_weather(weather_lines, keep=("station",)).where(F.col("airport_code").isin(list(HUB_AIRPORTS)))
        merge_weather(scanned, f"{self.folder}/weather")
        touched = identified.select("origin", "flight_date").unionByName(
            scanned.where("obs_date is not null").select(F.col("airport_code").alias("origin"), F.col("obs_date").alias("flight_date"))
        ).distinct().persist()
        try:
            self._renew(touched)
        finally:
            touched.unpersist()

    def _renew(self, touched: DataFrame) -> None:
        months = [r[MONTH] for r in touched.select(month_of("flight_date")).distinct().collect()]  # bounded by the calendar
        lines = self._log("lines").where(F.col(MONTH).isin(months)).join(touched, ["origin", "flight_date"], "left_semi")
        weather = read_weather_table(self.spark, f"{self.folder}/weather")
        written = self._log("flights")
        version = 1 + (written.agg(F.max("version")).first()[0] or 0) if written is not None else 1
        rows = with_weather(current_lines(lines), weather)
        self._append(rows.withColumn("version", F.lit(version).cast("bigint")), "flights")

    def read(self) -> DataFrame:
        """The current row of each flight whose current line is valid."""
        newest = latest_per_key(self._log("flights"), FLIGHT_KEYS, ("version",), ("valid", *VALUE_COLUMNS))
        return newest.where("valid").select(*FLIGHT_KEYS, *VALUE_COLUMNS)


def both_streams(spark: SparkSession, flights: str, weather: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered flight and weather lines as one stream of two structs, one of them null."""
    def packed(lines: DataFrame, name: str, other: str, schema) -> DataFrame:
        return lines.select(F.struct(*lines.columns).alias(name), F.lit(None).cast(schema).alias(other))

    return packed(flight_line_stream(spark, flights, max_files_per_trigger), "flight", "weather", WEATHER_LINE_SCHEMA) \
        .unionByName(packed(weather_line_stream(spark, weather, max_files_per_trigger), "weather", "flight", FLIGHT_LINE_SCHEMA))


def stream_current_weather(spark: SparkSession, flights: str, weather: str, folder: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep the tables in ``folder`` up to date with all lines delivered so far."""
    table = CurrentFlightWeather(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where("flight is not null").select("flight.*"), batch.where("weather is not null").select("weather.*"))

    run_available(both_streams(spark, flights, weather, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint)


_KEYS_SQL = ", ".join(FLIGHT_KEYS)
CURRENT_FLIGHT_WEATHER_SQL = f"""WITH {base.FLIGHT_SCAN_SQL_CTE}, {base.WEATHER_SCAN_SQL_CTE},
identified AS (
  SELECT r.*, try_cast(printf('%04d-%02d-%02d', try_cast(year AS INTEGER), try_cast(month AS INTEGER),
                              try_cast(day_of_month AS INTEGER)) AS DATE) AS flight_date
  FROM flight_records r WHERE year IS DISTINCT FROM 'Year' AND regexp_full_match(crs_dep_time, '-?[0-9]+')
    AND regexp_full_match(year, '-?[0-9]+') AND regexp_full_match(month, '-?[0-9]+')
    AND regexp_full_match(day_of_month, '-?[0-9]+')
),
current AS (
  SELECT * FROM identified
  WHERE flight_date IS NOT NULL AND unique_carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
    AND dest IS NOT NULL AND try_cast(crs_dep_time AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY flight_date, unique_carrier, flight_num, origin, dest, CAST(crs_dep_time AS INTEGER)
    ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, dep_delay DESC NULLS LAST,
             cancelled DESC NULLS LAST, day_of_week DESC NULLS LAST, distance DESC NULLS LAST) = 1
),
stations AS (
  SELECT * FROM weather_features QUALIFY row_number() OVER (PARTITION BY station, airport_code, obs_date
    ORDER BY loaded_at DESC, prcp DESC, awnd DESC, snow DESC, tmax DESC, tmin DESC) = 1
),
means AS (
  SELECT airport_code, obs_date, avg(awnd) AS awnd, avg(prcp) AS prcp, avg(snow) AS snow, avg(tmax) AS tmax, avg(tmin) AS tmin
  FROM stations GROUP BY airport_code, obs_date
),
features AS (
  SELECT DISTINCT c.flight_date, c.unique_carrier, c.flight_num, c.origin, c.dest, f.crs_dep_time, f.dep_delay,
         CASE WHEN f.dep_delay >= 15 THEN 1.0 ELSE 0.0 END AS label, f.month, f.day_of_month, f.day_of_week, f.dep_hour,
         f.distance, f.days_from_holiday
  FROM current c JOIN flight_features f ON c.flight_date = f.flight_date AND c.unique_carrier = f.unique_carrier
    AND c.flight_num = f.flight_num AND c.origin = f.origin AND c.dest = f.dest
    AND CAST(c.crs_dep_time AS INTEGER) = f.crs_dep_time AND c.loaded_at IS NOT DISTINCT FROM f.loaded_at
    AND c.source_file IS NOT DISTINCT FROM f.source_file AND c.cancelled = '0'
    AND try_cast(c.dep_delay AS DOUBLE) = f.dep_delay AND try_cast(c.day_of_week AS INTEGER) = f.day_of_week
    AND try_cast(c.distance AS DOUBLE) = f.distance
)
SELECT {", ".join("f." + c for c in FLIGHT_KEYS)}, dep_delay, label, month, day_of_month, day_of_week, dep_hour, distance,
       days_from_holiday, awnd, prcp, snow, tmax, tmin
FROM features f LEFT JOIN means m ON f.origin = m.airport_code AND f.flight_date = m.obs_date"""


def current_flight_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per hub flight with its origin's weather that day, from both tables read as streams."""
    job = work_path(spark, "streams", "current_weather", stable_name(tables_dir))
    stream_current_weather(spark, table_path(tables_dir, "flight_records"), table_path(tables_dir, "weather_daily"),
                           f"{job}/tables", f"{job}/checkpoint")
    return CurrentFlightWeather(spark, f"{job}/tables").read()
