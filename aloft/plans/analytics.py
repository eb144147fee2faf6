"""Delay analytics, data-quality audits and weather summaries.

Every job aggregates before it joins: flight rows are reduced to one row
per airport-day (or coarser) first, so joins combine small aggregates and
no raw flight row crosses the network twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import HUB_AIRPORTS, TEST_YEAR, TRAIN_YEAR, WEATHER_FEATURES
from aloft.functions.labels import is_late
from aloft.operators.features import flight_features
from aloft.operators.filters import hub_flights
from aloft.operators.joins import daily_mean_weather, weather_rows_per_day
from aloft.operators.validation import with_flight_reason
from aloft.plans import base
from aloft.plans.base import FLIGHT_SCAN_SQL_CTE, JOIN_SQL_CTE, WEATHER_SCAN_SQL_CTE
from aloft.sources.flights import flight_field, is_flight_header, typed_flight_columns

def _late_count():
    return F.count_if(is_late(F.col("dep_delay"))).alias("n_late")


def _rate_aggs():
    return [F.count(F.lit(1)).alias("n_flights"), _late_count()]


def _with_share(df: DataFrame) -> DataFrame:
    return df.withColumn("late_share", F.col("n_late") / F.col("n_flights"))


_SQL_RATE = ("CAST(count(*) AS BIGINT) AS n_flights, CAST(count_if(dep_delay >= 15) AS BIGINT) AS n_late, "
             "count_if(dep_delay >= 15) / count(*) AS late_share")


def delay_rate_by_airport_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how badly each hub's flights leave late, per year and month."""
    rows = base.flight_feature_rows(spark, tables_dir)
    out = rows.groupBy("origin", "year", F.month("flight_date").alias("month")).agg(
        *_rate_aggs(), F.avg("dep_delay").alias("mean_delay"), F.max("dep_delay").alias("max_delay"))
    return _with_share(out).select("origin", "year", "month", "n_flights", "n_late", "late_share",
                                   "mean_delay", "max_delay")


DELAY_RATE_BY_AIRPORT_MONTH_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT origin, year, CAST(month(flight_date) AS INTEGER) AS month, {_SQL_RATE},
       avg(dep_delay) AS mean_delay, max(dep_delay) AS max_delay
FROM flight_features GROUP BY origin, year, month(flight_date)"""


def delay_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share by scheduled departure hour and year."""
    rows = base.flight_feature_rows(spark, tables_dir)
    out = rows.groupBy("year", F.col("dep_hour").cast("int").alias("dep_hour")).agg(
        *_rate_aggs(), F.avg("dep_delay").alias("mean_delay"))
    return _with_share(out).select("year", "dep_hour", "n_flights", "n_late", "late_share", "mean_delay")


DELAY_RATE_BY_HOUR_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT year, CAST(dep_hour AS INTEGER) AS dep_hour, {_SQL_RATE}, avg(dep_delay) AS mean_delay
FROM flight_features GROUP BY year, CAST(dep_hour AS INTEGER)"""


def delay_rate_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share by the delivered day-of-week value and year."""
    rows = base.flight_feature_rows(spark, tables_dir)
    out = rows.groupBy("year", F.col("day_of_week").cast("int").alias("day_of_week")).agg(*_rate_aggs())
    return _with_share(out).select("year", "day_of_week", "n_flights", "n_late", "late_share")


DELAY_RATE_BY_WEEKDAY_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT year, CAST(day_of_week AS INTEGER) AS day_of_week, {_SQL_RATE}
FROM flight_features GROUP BY year, CAST(day_of_week AS INTEGER)"""


def delay_rate_by_holiday_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share against the distance in days to the nearest listed holiday."""
    rows = base.flight_feature_rows(spark, tables_dir)
    # Reduce to one row per day first: the distinct-day count then needs no
    # per-row distinct state, and the second aggregation is over days only.
    per_day = rows.groupBy("year", F.col("days_from_holiday").cast("int").alias("days_from_holiday"),
                           "flight_date").agg(*_rate_aggs())
    out = per_day.groupBy("year", "days_from_holiday").agg(
        F.sum("n_flights").alias("n_flights"), F.sum("n_late").alias("n_late"),
        F.count(F.lit(1)).alias("n_days"))
    return _with_share(out).select("year", "days_from_holiday", "n_flights", "n_late", "late_share", "n_days")


DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT year, CAST(days_from_holiday AS INTEGER) AS days_from_holiday, {_SQL_RATE},
       CAST(count(DISTINCT flight_date) AS BIGINT) AS n_days
FROM flight_features GROUP BY year, CAST(days_from_holiday AS INTEGER)"""


def precipitation_band(prcp):
    """'none' (0), 'trace' (<0.1), 'light' (<0.5), 'moderate' (<1), 'heavy' (>=1)."""
    return (F.when(prcp == 0, "none").when(prcp < 0.1, "trace").when(prcp < 0.5, "light")
            .when(prcp < 1.0, "moderate").when(prcp >= 1.0, "heavy"))


def delay_rate_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share of joined flights by precipitation band and snowfall."""
    rows = base.joined_rows(spark, tables_dir)
    out = rows.groupBy("year", precipitation_band(F.col("prcp")).alias("prcp_band"),
                       (F.col("snow") > 0).alias("snowy")).agg(*_rate_aggs())
    return _with_share(out).select("year", "prcp_band", "snowy", "n_flights", "n_late", "late_share")


DELAY_RATE_BY_WEATHER_SQL = f"""WITH {JOIN_SQL_CTE},
banded AS (
  SELECT year, CASE WHEN prcp = 0 THEN 'none' WHEN prcp < 0.1 THEN 'trace' WHEN prcp < 0.5 THEN 'light'
    WHEN prcp < 1 THEN 'moderate' WHEN prcp >= 1 THEN 'heavy' END AS prcp_band, snow > 0 AS snowy, dep_delay
  FROM flight_weather
)
SELECT year, prcp_band, snowy, {_SQL_RATE} FROM banded GROUP BY year, prcp_band, snowy"""


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delays per hub in 15-minute bins (bin_start = largest multiple of 15 not above)."""
    rows = base.flight_feature_rows(spark, tables_dir)
    bin_start = (F.floor(F.col("dep_delay") / 15.0) * 15).cast("bigint")
    return rows.groupBy("origin", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_flights"))


DELAY_HISTOGRAM_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT origin, CAST(floor(dep_delay / 15) * 15 AS BIGINT) AS bin_start, CAST(count(*) AS BIGINT) AS n_flights
FROM flight_features GROUP BY origin, CAST(floor(dep_delay / 15) * 15 AS BIGINT)"""


def daily_airport_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hub and day: flight counts and delays beside that day's mean weather."""
    flights = base.flight_feature_rows(spark, tables_dir).groupBy("origin", "flight_date").agg(
        *_rate_aggs(), F.avg("dep_delay").alias("mean_delay"))
    weather = base.weather_feature_rows(spark, tables_dir).groupBy(
        F.col("airport_code").alias("origin"), F.col("obs_date").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("weather_rows"), *[F.avg(c).alias(c) for c in WEATHER_FEATURES])
    joined = flights.join(weather, ["origin", "flight_date"], "left")
    return joined.select("origin", "flight_date", "n_flights", "n_late", "mean_delay",
                         F.coalesce("weather_rows", F.lit(0)).alias("weather_rows"),
                         "prcp", "snow", "tmax", "tmin", "awnd")


DAILY_AIRPORT_SUMMARY_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE},{WEATHER_SCAN_SQL_CTE},
f AS (SELECT origin, flight_date, CAST(count(*) AS BIGINT) AS n_flights,
             CAST(count_if(dep_delay >= 15) AS BIGINT) AS n_late, avg(dep_delay) AS mean_delay
      FROM flight_features GROUP BY origin, flight_date),
w AS (SELECT airport_code, obs_date, count(*) AS weather_rows, avg(prcp) AS prcp, avg(snow) AS snow,
             avg(tmax) AS tmax, avg(tmin) AS tmin, avg(awnd) AS awnd
      FROM weather_features GROUP BY airport_code, obs_date)
SELECT f.origin, f.flight_date, f.n_flights, f.n_late, f.mean_delay, CAST(coalesce(w.weather_rows, 0) AS BIGINT)
       AS weather_rows, w.prcp, w.snow, w.tmax, w.tmin, w.awnd
FROM f LEFT JOIN w ON f.origin = w.airport_code AND f.flight_date = w.obs_date"""


def duplicate_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-days with two or more valid weather rows and how many flight rows each multiplies."""
    weather = base.weather_feature_rows(spark, tables_dir)
    dup = (weather.groupBy("airport_code", "obs_date")
           .agg(F.count(F.lit(1)).alias("weather_rows"),
                F.count_distinct(*WEATHER_FEATURES).alias("distinct_values"),
                F.min("prcp").alias("min_prcp"), F.max("prcp").alias("max_prcp"))
           .where(F.col("weather_rows") >= 2))
    flights = base.flight_feature_rows(spark, tables_dir).groupBy(
        F.col("origin").alias("airport_code"), F.col("flight_date").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("flight_rows"))
    return (dup.join(flights, ["airport_code", "obs_date"], "left")
            .select("airport_code", "obs_date", "weather_rows", "distinct_values", "min_prcp", "max_prcp",
                    F.coalesce("flight_rows", F.lit(0)).alias("flight_rows")))


DUPLICATE_WEATHER_DAYS_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE},{WEATHER_SCAN_SQL_CTE},
d AS (SELECT airport_code, obs_date, count(*) AS weather_rows,
             count(DISTINCT (awnd, prcp, snow, tmax, tmin)) AS distinct_values, min(prcp) AS min_prcp,
             max(prcp) AS max_prcp
      FROM weather_features GROUP BY airport_code, obs_date HAVING count(*) >= 2),
f AS (SELECT origin, flight_date, count(*) AS flight_rows FROM flight_features GROUP BY origin, flight_date)
SELECT d.airport_code, d.obs_date, CAST(d.weather_rows AS BIGINT) AS weather_rows,
       CAST(d.distinct_values AS BIGINT) AS distinct_values, d.min_prcp, d.max_prcp,
       CAST(coalesce(f.flight_rows, 0) AS BIGINT) AS flight_rows
FROM d LEFT JOIN f ON f.origin = d.airport_code AND f.flight_date = d.obs_date"""


def weather_coverage(spark: SparkSession, tables_dir: str,
                     years: tuple[int, ...] = (TRAIN_YEAR, TEST_YEAR)) -> DataFrame:
    """Per listed airport and study year: days with usable weather, missing days, multi-row days."""
    codes = base.airports(spark, tables_dir).select(
        "airport_code", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    per_day = weather_rows_per_day(base.weather_feature_rows(spark, tables_dir))
    per_year = (per_day.where(F.year("obs_date").isin(*years))
                .groupBy("airport_code", F.year("obs_date").alias("year"))
                .agg(F.count(F.lit(1)).alias("days_with_weather"),
                     F.count_if(F.col("weather_rows") >= 2).alias("days_multi")))
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                              F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    joined = codes.join(per_year, ["airport_code", "year"], "left")
    with_weather = F.coalesce("days_with_weather", F.lit(0)).cast("bigint")
    return joined.select(
        "airport_code", "year", days_in_year.alias("days_in_year"), with_weather.alias("days_with_weather"),
        (days_in_year - with_weather).alias("days_missing"),
        F.coalesce("days_multi", F.lit(0)).cast("bigint").alias("days_multi"))


WEATHER_COVERAGE_SQL = f"""WITH {WEATHER_SCAN_SQL_CTE},
pd AS (SELECT airport_code, obs_date, count(*) AS n FROM weather_features GROUP BY airport_code, obs_date),
py AS (SELECT airport_code, year(obs_date) AS year, count(*) AS days_with_weather, count_if(n >= 2) AS days_multi
       FROM pd WHERE year(obs_date) IN ({TRAIN_YEAR}, {TEST_YEAR}) GROUP BY airport_code, year(obs_date)),
a AS (SELECT airport_code, y.year FROM airports, (VALUES ({TRAIN_YEAR}), ({TEST_YEAR})) y(year))
SELECT a.airport_code, CAST(a.year AS INTEGER) AS year,
       CAST(make_date(a.year + 1, 1, 1) - make_date(a.year, 1, 1) AS INTEGER) AS days_in_year,
       CAST(coalesce(py.days_with_weather, 0) AS BIGINT) AS days_with_weather,
       CAST((make_date(a.year + 1, 1, 1) - make_date(a.year, 1, 1)) - coalesce(py.days_with_weather, 0) AS BIGINT)
         AS days_missing,
       CAST(coalesce(py.days_multi, 0) AS BIGINT) AS days_multi
FROM a LEFT JOIN py ON a.airport_code = py.airport_code AND a.year = py.year"""


def cancellation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated, cancelled and unreadable cancellation flags per delivered origin, year and month."""
    scan = base.flight_scan(spark, tables_dir)
    c = F.col("cancelled")
    return scan.groupBy("origin", "year", "month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(c == "0").alias("n_operated"),
        F.count_if(c == "1").alias("n_cancelled"),
        F.count_if(~c.isin("0", "1") | c.isNull()).alias("n_other"))


CANCELLATION_COUNTS_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT origin, year, month, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(coalesce(cancelled = '0', false)) AS BIGINT) AS n_operated,
       CAST(count_if(coalesce(cancelled = '1', false)) AS BIGINT) AS n_cancelled,
       CAST(count_if(cancelled IS NULL OR cancelled NOT IN ('0', '1')) AS BIGINT) AS n_other
FROM flight_scan GROUP BY origin, year, month"""


def join_row_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and hub: flights the weather join drops (no weather) and repeats (duplicate weather)."""
    flights = base.flight_dataset_rows(spark, tables_dir).groupBy("split", "origin", "flight_date").agg(
        F.count(F.lit(1)).alias("n"))
    per_day = weather_rows_per_day(base.weather_feature_rows(spark, tables_dir)).select(
        F.col("airport_code").alias("origin"), F.col("obs_date").alias("flight_date"), "weather_rows")
    joined = flights.join(per_day, ["origin", "flight_date"], "left").withColumn(
        "weather_rows", F.coalesce("weather_rows", F.lit(0)))
    return joined.groupBy("split", "origin").agg(
        F.sum("n").alias("flight_rows"),
        F.sum(F.col("n") * F.col("weather_rows")).alias("joined_rows"),
        F.sum(F.when(F.col("weather_rows") == 0, F.col("n")).otherwise(0)).alias("unmatched_rows"),
        F.sum(F.when(F.col("weather_rows") >= 2, F.col("n")).otherwise(0)).alias("repeated_rows"))


JOIN_ROW_LOSS_SQL = f"""WITH {base.DATASETS_SQL_CTE},
pd AS (SELECT airport_code, obs_date, count(*) AS w FROM weather_features GROUP BY airport_code, obs_date),
fr AS (SELECT d.split, d.origin, coalesce(pd.w, 0) AS w FROM flight_dataset d
       LEFT JOIN pd ON d.origin = pd.airport_code AND d.flight_date = pd.obs_date)
SELECT split, origin, CAST(count(*) AS BIGINT) AS flight_rows, CAST(sum(w) AS BIGINT) AS joined_rows,
       CAST(count_if(w = 0) AS BIGINT) AS unmatched_rows, CAST(count_if(w >= 2) AS BIGINT) AS repeated_rows
FROM fr GROUP BY split, origin"""


def late_flight_records(spark: SparkSession, tables_dir: str, late_after_days: int = 30) -> DataFrame:
    """Per flight month: lines loaded more than ``late_after_days`` after the month's first load."""
    scan = base.flight_scan(spark, tables_dir).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    firsts = scan.groupBy("year", "month").agg(F.min("loaded_at").alias("first_load"))
    limit = F.col("first_load") + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    marked = scan.join(firsts, ["year", "month"]).select(
        "year", "month", "loaded_at", "first_load", (F.col("loaded_at") > limit).alias("late"))
    out = marked.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("late").alias("n_late"),
        F.min("first_load").alias("first_load"), F.max("loaded_at").alias("last_load"))
    return out.withColumn("max_lateness_days",
                          F.timestamp_diff("DAY", F.col("first_load"), F.col("last_load")).cast("bigint"))


LATE_FLIGHT_RECORDS_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE},
s AS (SELECT year, month, loaded_at FROM flight_scan WHERE year IS NOT NULL AND month IS NOT NULL),
g AS (SELECT year, month, min(loaded_at) AS first_load FROM s GROUP BY year, month)
SELECT s.year, s.month, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(s.loaded_at > g.first_load + INTERVAL 30 DAY) AS BIGINT) AS n_late,
       min(g.first_load) AS first_load, max(s.loaded_at) AS last_load,
       CAST((epoch_us(max(s.loaded_at)) - epoch_us(min(g.first_load))) // 86400000000 AS BIGINT)
         AS max_lateness_days
FROM s JOIN g ON s.year = g.year AND s.month = g.month GROUP BY s.year, s.month"""


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered flight file: lines, header lines, feature lines, quarantined lines and the rest.

    One pass over the lines: every line is typed once and classified, then
    counted per file.
    """
    lines = base.flight_lines(spark, tables_dir)
    typed = lines.select(is_flight_header(lines).alias("is_header"), *typed_flight_columns(lines))
    kept = (~F.col("is_header")) & (F.col("cancelled") == "0") & F.col("origin").isin(list(HUB_AIRPORTS))
    checked = with_flight_reason(typed).select(
        "source_file", "loaded_at", "is_header", kept.alias("kept"), "reason")
    out = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("is_header").alias("header_lines"),
        F.count_if(F.col("kept") & F.col("reason").isNull()).alias("feature_lines"),
        F.count_if(F.col("kept") & F.col("reason").isNotNull()).alias("quarantined_lines"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    other = F.col("n_lines") - F.col("header_lines") - F.col("feature_lines") - F.col("quarantined_lines")
    return out.select("source_file", "n_lines", "header_lines", "feature_lines", "quarantined_lines",
                      other.alias("other_lines"), "first_loaded_at", "last_loaded_at")


LOAD_AUDIT_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE},
a AS (SELECT source_file, count(*) AS n_lines, count_if(year IS NOT DISTINCT FROM 'Year') AS header_lines,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM flight_records GROUP BY source_file),
f AS (SELECT source_file, count(*) AS n FROM flight_features GROUP BY source_file),
q AS (SELECT source_file, count(*) AS n FROM checked_rows WHERE reason IS NOT NULL GROUP BY source_file)
SELECT a.source_file, CAST(a.n_lines AS BIGINT) AS n_lines, CAST(a.header_lines AS BIGINT) AS header_lines,
       CAST(coalesce(f.n, 0) AS BIGINT) AS feature_lines, CAST(coalesce(q.n, 0) AS BIGINT) AS quarantined_lines,
       CAST(a.n_lines - a.header_lines - coalesce(f.n, 0) - coalesce(q.n, 0) AS BIGINT) AS other_lines,
       a.first_loaded_at, a.last_loaded_at
FROM a LEFT JOIN f ON a.source_file IS NOT DISTINCT FROM f.source_file
LEFT JOIN q ON a.source_file IS NOT DISTINCT FROM q.source_file"""


def weather_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport and month: days, wet days, total rain, deepest snow and mean temperatures.

    Repeated and multi-station days are first averaged to one value set per day.
    """
    daily = daily_mean_weather(base.weather_feature_rows(spark, tables_dir))
    return daily.groupBy("airport_code", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("prcp") > 0).alias("wet_days"),
        F.sum("prcp").alias("total_prcp"), F.max("snow").alias("max_snow"),
        F.avg("tmax").alias("mean_tmax"), F.avg("tmin").alias("mean_tmin"))


WEATHER_MONTHLY_SUMMARY_SQL = f"""WITH {WEATHER_SCAN_SQL_CTE},
d AS (SELECT airport_code, obs_date, avg(prcp) AS prcp, avg(snow) AS snow, avg(tmax) AS tmax, avg(tmin) AS tmin
      FROM weather_features GROUP BY airport_code, obs_date)
SELECT airport_code, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_days, CAST(count_if(prcp > 0) AS BIGINT) AS wet_days,
       sum(prcp) AS total_prcp, max(snow) AS max_snow, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin
FROM d GROUP BY airport_code, year(obs_date), month(obs_date)"""


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile delay per hub and year, rank error at most 1/accuracy.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    airport is summarized on every task before the shuffle.
    """
    rows = base.flight_feature_rows(spark, tables_dir)
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("origin", "year").agg(F.count(F.lit(1)).alias("n_flights"), q.alias("q"))
    return out.select("origin", "year", "n_flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_tails(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft (tail numbers) per carrier and year, HyperLogLog++ with error ``rsd``."""
    lines = base.flight_lines(spark, tables_dir)
    tail = flight_field(lines, "tail_num")
    kept = lines.where(~is_flight_header(lines) & (flight_field(lines, "cancelled") == "0")
                       & tail.isNotNull() & (tail != ""))
    return kept.groupBy(flight_field(lines, "unique_carrier").alias("unique_carrier"),
                        flight_field(lines, "year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct(tail, rsd).alias("tails_estimate"))


APPROX_DISTINCT_TAILS_EXACT_SQL = """
SELECT unique_carrier, year, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT tail_num) AS BIGINT)
       AS tails_exact
FROM flight_records
WHERE year IS DISTINCT FROM 'Year' AND cancelled = '0' AND tail_num IS NOT NULL AND tail_num <> ''
GROUP BY unique_carrier, year"""


def delay_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share and mean delay per carrier and year over valid hub flights.

    The carrier is not a model feature; this shows whether it would carry
    signal beyond the calendar, hour and distance features.
    """
    lines = base.flight_lines(spark, tables_dir)
    typed = lines.where(~is_flight_header(lines)).select(
        *typed_flight_columns(lines), flight_field(lines, "unique_carrier").alias("unique_carrier"))
    rows = flight_features(hub_flights(typed), keep=("unique_carrier",))
    out = rows.groupBy("unique_carrier", "year").agg(*_rate_aggs(), F.avg("dep_delay").alias("mean_delay"))
    return _with_share(out).select("unique_carrier", "year", "n_flights", "n_late", "late_share", "mean_delay")


DELAY_RATE_BY_CARRIER_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT unique_carrier, year, {_SQL_RATE}, avg(dep_delay) AS mean_delay
FROM flight_features GROUP BY unique_carrier, year"""
