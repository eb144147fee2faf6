"""Incremental flight and weather jobs.

Each job function takes ``(spark, tables_dir)``, streams the delivered
table, and returns the job's output table read back after the stream has
caught up.  Sinks and checkpoints live under the shared work folder; a
second run resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import FLIGHT_FEATURES
from aloft.functions.labels import delay_label, is_late
from aloft.operators.features import flight_features, weather_features
from aloft.operators.filters import hub_flights
from aloft.operators.joins import join_weather
from aloft.plans import base
from aloft.plans.deliveries import FLIGHT_IDENTITY, LINE_COLUMNS, VERSION_ORDER, identified_lines
from aloft.plans.models import as_vectors
from aloft.operators.vectors import feature_array
from aloft.session import path_exists, stable_name, work_path
from aloft.sources.flights import scan_flights
from aloft.sources.layouts import table_path
from aloft.sources.weather import scan_weather
from aloft.streaming.runner import batch_folder, latest_per_key, run_available
from aloft.streaming.sources import flight_line_stream, weather_line_stream

SCAN_COLUMNS = ("year", "month", "day_of_month", "day_of_week", "crs_dep_time", "dep_delay", "origin", "distance",
                "cancelled", "source_file", "loaded_at")


def _job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return work_path(spark, "streams", job, stable_name(tables_dir))


# ---------------------------------------------------------------------------
# Typed ingest.

def ingest_flights(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append typed flight lines (headers dropped) to a Parquet table, exactly once."""
    lines = flight_line_stream(spark, source, max_files_per_trigger)
    typed = scan_flights(lines)
    run_available(typed.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


FLIGHT_INCREMENTAL_INGEST_SQL = f"WITH {base.FLIGHT_SCAN_SQL_CTE} SELECT {', '.join(SCAN_COLUMNS)} FROM flight_scan"


def flight_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight lines appended as they are loaded, surviving stops and restarts."""
    job = _job_dir(spark, "flight_ingest", tables_dir)
    ingest_flights(spark, table_path(tables_dir, "flight_records"), f"{job}/table", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/table").select(*SCAN_COLUMNS)


# ---------------------------------------------------------------------------
# Scoring with a saved model.

def stream_scores(spark: SparkSession, source: str, model_path: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Score valid hub flight lines with a saved pipeline (never refitted) and append the predictions."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    rows = flight_features(hub_flights(scan_flights(flight_line_stream(spark, source, max_files_per_trigger))),
                           keep=("loaded_at",))
    examples = as_vectors(rows.withColumn("features_array", feature_array(FLIGHT_FEATURES)), "features_array")
    scored = model.transform(examples).select(
        "origin", "flight_date", "dep_delay", delay_label(F.col("dep_delay")).alias("label"), "loaded_at",
        F.col("prediction").cast("double").alias("prediction"))
    run_available(scored.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def baseline_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Saved baseline pipeline (unscaled logistic regression, flight features); fitted once if absent."""
    from pyspark.ml import PipelineModel

    from aloft.plans.experiments import PreparedSets
    from aloft.plans.models import Run, fit

    path = f"{work_path(spark, 'models', stable_name(tables_dir))}/logistic_regression__flight__raw"
    if path_exists(spark, f"{path}/metadata"):
        PipelineModel.load(path)  # a damaged model is an error, not a reason to fit a new one
        return path
    sets = PreparedSets(spark, tables_dir, ("flight",))
    try:
        fit(Run("logistic_regression", "flight", False), sets.train("flight")).write().overwrite().save(path)
    finally:
        sets.release()
    return path


def streaming_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the saved baseline model for flight lines as they are loaded."""
    job = _job_dir(spark, "scoring", tables_dir)
    model_path = baseline_model_path(spark, tables_dir)
    stream_scores(spark, table_path(tables_dir, "flight_records"), model_path, f"{job}/table", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/table").select(
        "origin", "flight_date", "dep_delay", "label", "loaded_at", "prediction")


# ---------------------------------------------------------------------------
# Running per-day counts kept in streaming state.

DAY_KEYS = ("origin", "flight_date")
DAY_VALUES = ("n_flights", "n_late", "last_loaded_at")


def stream_daily_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep per (origin, day) counts in streaming state; write each batch's updated days.

    There is no watermark: a line loaded months late still counts for its
    own day.  The state holds one row per hub airport and day, so it grows
    with the calendar, not with the lines.  Each batch's updated rows are
    written to a folder of their own.  Counts only grow, so the current row
    of a day is the one with the highest counts, also when a batch or, with
    a new checkpoint, the whole stream is replayed.
    """
    rows = flight_features(hub_flights(scan_flights(flight_line_stream(spark, source, max_files_per_trigger))),
                           keep=("loaded_at",))
    counts = rows.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(is_late(F.col("dep_delay"))).alias("n_late"),
        F.max("loaded_at").alias("last_loaded_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(table))

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current per-day counts: for each (origin, day), the row with the highest counts."""
    return latest_per_key(spark.read.parquet(table), DAY_KEYS, DAY_VALUES, ())


STREAMING_DAILY_DELAY_COUNTS_SQL = f"""WITH {base.FLIGHT_SCAN_SQL_CTE}
SELECT origin, flight_date, CAST(count(*) AS BIGINT) AS n_flights, CAST(count_if(dep_delay >= 15) AS BIGINT) AS n_late,
       max(loaded_at) AS last_loaded_at
FROM flight_features GROUP BY origin, flight_date"""


def streaming_daily_delay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running flight and late-departure counts per hub and day while lines are loaded."""
    job = _job_dir(spark, "daily_counts", tables_dir)
    stream_daily_counts(spark, table_path(tables_dir, "flight_records"), f"{job}/table", f"{job}/checkpoint")
    return read_daily_counts(spark, f"{job}/table")


# ---------------------------------------------------------------------------
# Enrichment against the current weather table.

ENRICHED_COLUMNS = ("origin", "flight_date", "dep_delay", "loaded_at", "awnd", "prcp", "snow", "tmax", "tmin")


def stream_enrichment(spark: SparkSession, source: str, weather: DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Join each streamed hub flight to the fixed weather table (stream-static inner join)."""
    rows = flight_features(hub_flights(scan_flights(flight_line_stream(spark, source, max_files_per_trigger))),
                           keep=("loaded_at",))
    enriched = join_weather(rows, weather).select(*ENRICHED_COLUMNS)
    run_available(enriched.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


STREAMING_WEATHER_ENRICHMENT_SQL = f"""WITH {base.FLIGHT_SCAN_SQL_CTE},{base.WEATHER_SCAN_SQL_CTE}
SELECT f.origin, f.flight_date, f.dep_delay, f.loaded_at, w.awnd, w.prcp, w.snow, w.tmax, w.tmin
FROM flight_features f JOIN weather_features w ON f.origin = w.airport_code AND f.flight_date = w.obs_date"""


def streaming_weather_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub flight line, as it is loaded, with every weather row of its origin and day."""
    job = _job_dir(spark, "enrichment", tables_dir)
    weather = base.weather_feature_rows(spark, tables_dir)
    stream_enrichment(spark, table_path(tables_dir, "flight_records"), weather, f"{job}/table", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/table").select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------------------
# Exact-line deduplication against the written table.

def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    cond = None
    for c in columns:
        term = left[f"`{c}`"].eqNullSafe(right[f"`{c}`"])
        cond = term if cond is None else cond & term
    return cond


def stream_dedup(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Write each distinct delivered line once.

    Lines that the table has for the batch's load days are left out (the table
    is partitioned by load day, so only those partitions are read), and the
    rest is made distinct.  Copies of a line share ``loaded_at``, so the check
    never looks beyond the batch's load days and never drops a line however
    late it arrives.  A replayed batch finds its own lines already written and
    adds nothing.  Lines are dealt out in ranges of load days, and a day with
    very many lines to several tasks, so the number of files grows with the days plus
    the tasks and not with their product.
    """
    lines = flight_line_stream(spark, source, max_files_per_trigger)
    columns = lines.columns

    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("load_date", F.to_date("loaded_at"))
        if path_exists(spark, table):
            days = [r["load_date"] for r in new.select("load_date").distinct().collect()]
            existing = spark.read.schema(new.schema).parquet(table).where(F.col("load_date").isin(days))
            new = new.join(existing, _null_safe_match(new, existing, columns + ["load_date"]), "left_anti")
        dealt = new.withColumn("_line", F.xxhash64(*[F.col(f"`{c}`") for c in columns])).repartitionByRange("load_date", "_line")
        dealt.dropDuplicates().drop("_line").write.mode("append").partitionBy("load_date").parquet(table)

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


STREAMING_FLIGHT_DEDUP_SQL = f"""
SELECT DISTINCT {', '.join(LINE_COLUMNS)} FROM (SELECT DISTINCT * FROM flight_records)"""


def streaming_flight_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delivered flight line written once while lines stream in."""
    job = _job_dir(spark, "dedup", tables_dir)
    stream_dedup(spark, table_path(tables_dir, "flight_records"), f"{job}/table", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/table").select(*LINE_COLUMNS)


# ---------------------------------------------------------------------------
# Weather upsert keyed by station and day.

WEATHER_KEYS = ("station", "airport_code", "obs_date")
WEATHER_ORDER = ("loaded_at", "prcp", "awnd", "snow", "tmax", "tmin")


def merge_weather(batch: DataFrame, table: str) -> None:
    """Merge valid weather rows into the keyed table: reduce the batch per key, then write its rows.

    The table keeps one folder per applied batch; the current row of a key
    is the greatest (loaded_at, prcp, awnd, snow, tmax, tmin) over all of
    them.  Applying the same rows again, in any batches and with any
    checkpoint, leaves every key's greatest row unchanged.
    """
    valid = weather_features(batch, keep=("station", "loaded_at"))
    reduced = latest_per_key(valid, WEATHER_KEYS, WEATHER_ORDER, ())
    reduced.write.parquet(batch_folder(table))


WEATHER_DAILY_UPSERT_SQL = f"""WITH {base.WEATHER_SCAN_SQL_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, airport_code, obs_date
    ORDER BY loaded_at DESC, prcp DESC, awnd DESC, snow DESC, tmax DESC, tmin DESC) AS rn
  FROM weather_features
)
SELECT station, airport_code, obs_date, awnd, prcp, snow, tmax, tmin, loaded_at FROM ranked WHERE rn = 1"""


def read_weather_table(spark: SparkSession, table: str) -> DataFrame:
    """Current weather rows of the keyed table."""
    current = latest_per_key(spark.read.parquet(table), WEATHER_KEYS, WEATHER_ORDER, ())
    return current.select(*WEATHER_KEYS, "awnd", "prcp", "snow", "tmax", "tmin", "loaded_at")


def compact_weather_table(spark: SparkSession, table: str, target: str) -> None:
    """Write the table's batches as one into ``target``, from which the stream can go on."""
    read_weather_table(spark, table).write.parquet(batch_folder(target))


def stream_weather_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Merge streamed weather lines into the keyed table."""
    lines = weather_line_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_weather(scan_weather(batch, keep=("station",)), table)

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def weather_daily_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather lines merged into a table keyed by station, airport and day; later loads replace earlier ones."""
    job = _job_dir(spark, "weather_upsert", tables_dir)
    stream_weather_upsert(spark, table_path(tables_dir, "weather_daily"), f"{job}/table", f"{job}/checkpoint")
    return read_weather_table(spark, f"{job}/table")




# ---------------------------------------------------------------------------
# Latest version of each scheduled flight, kept as a keyed table.

def merge_flight_versions(lines: DataFrame, table: str) -> None:
    """Upsert a batch of delivered lines, with their ``input_file``, into the table keyed by the flight identity.

    The batch is reduced to one row per identity and file (the latest line
    and the number of lines).  A file is always read as a whole, so reading
    it again, with whatever checkpoint, gives rows that change nothing.  Lines are
    dealt out by flight and file first: few of them share both, so sorting all lines
    that a task reads would take much memory and hardly reduce them.
    """
    per_file = identified_lines(lines).select(*FLIGHT_IDENTITY, "input_file", *VERSION_ORDER).repartition(
        *FLIGHT_IDENTITY, "input_file").groupBy(*FLIGHT_IDENTITY, "input_file").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("latest"), F.count(F.lit(1)).alias("versions"))
    per_file.write.parquet(batch_folder(table))


def _versions_by_file(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).repartition(*FLIGHT_IDENTITY).groupBy(*FLIGHT_IDENTITY, "input_file").agg(
        F.max("latest").alias("latest"), F.max("versions").alias("versions"))


def read_flight_versions(spark: SparkSession, table: str) -> DataFrame:
    """Current version per flight identity: the greatest latest line, with the lines of all files counted."""
    current = _versions_by_file(spark, table).groupBy(*FLIGHT_IDENTITY).agg(
        F.max("latest").alias("latest"), F.sum("versions").alias("versions"))
    return current.select(*FLIGHT_IDENTITY, "latest.dep_delay", "latest.cancelled", "latest.source_file",
                          "latest.loaded_at", "versions")


def compact_flight_versions(spark: SparkSession, table: str, target: str) -> None:
    """Write the table's batches as one into ``target``, from which the stream can go on."""
    _versions_by_file(spark, table).write.parquet(batch_folder(target))


def stream_flight_versions(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Upsert streamed flight lines into the table keyed by flight identity."""
    lines = flight_line_stream(spark, source, max_files_per_trigger).withColumn("input_file", F.input_file_name())

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_flight_versions(batch, table)

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def flight_latest_version_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-loaded line per scheduled flight, upserted into a keyed table as lines are loaded."""
    job = _job_dir(spark, "flight_versions", tables_dir)
    stream_flight_versions(spark, table_path(tables_dir, "flight_records"), f"{job}/table", f"{job}/checkpoint")
    return read_flight_versions(spark, f"{job}/table")
