"""Persisted tables: the labeled feature table and where jobs keep their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import FLIGHT_FEATURES, FLIGHT_WEATHER_FEATURES
from aloft.functions.labels import delay_label
from aloft.operators.features import feature_columns
from aloft.operators.validation import flight_quarantine, weather_quarantine, with_flight_reason
from aloft.plans import base
from aloft.plans.base import DATASETS_SQL_CTE
from aloft.plans.datasets import both_datasets
from aloft.session import path_exists, run_id, stable_name, work_path

FEATURE_TABLE_SCHEMA = ("feature_set string, split string, origin string, flight_date date, label double, "
                        "features array<double>")
FEATURE_TABLE_COLUMNS = ("feature_set", "split", "origin", "flight_date", "label", "features")
POINTER_SCHEMA = "number bigint, path string"


def write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Replace, as a whole, every partition that ``df`` has rows for.

    Dynamic partition overwrite stages the new files and swaps each
    partition in at commit, so a rerun replaces rather than adds rows and a
    failed run leaves the previous partitions in place.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def feature_table_path(spark: SparkSession, tables_dir: str) -> str:
    """New location for a labeled feature table of ``tables_dir`` under the work folder."""
    return work_path(spark, "feature_table", stable_name(tables_dir), run_id())


def write_feature_table(spark: SparkSession, tables_dir: str, feature_sets: tuple[str, ...] | None = None) -> str:
    """Write labeled sets partitioned by feature set and split; returns the table path.

    Both sets are built from one scan of the flight lines (``both_datasets``)
    and written by one job.  Each table gets a folder of its own, so earlier
    tables and frames that read them stay as they are.
    """
    path = feature_table_path(spark, tables_dir)
    rows = both_datasets(spark, tables_dir, feature_sets).select(*FEATURE_TABLE_COLUMNS)
    rows.write.partitionBy("feature_set", "split").parquet(path)
    return path


def _pointers(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, "feature_table", stable_name(tables_dir), "current")


def current_feature_table_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the feature table of ``tables_dir`` that was published last, or None."""
    last = _last_pointer(spark, _pointers(spark, tables_dir))
    return last.path if last else None


def _last_pointer(spark: SparkSession, pointers: str):
    if not path_exists(spark, pointers):
        return None
    return spark.read.schema(POINTER_SCHEMA).json(pointers).orderBy(F.desc("number"), "path").first()


def publish_feature_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Make the complete table at ``path`` the current one of ``tables_dir``.

    One small file is added that names the table, so all partitions are
    replaced at once, those without new rows included, and a run that stopped
    before this step leaves the current table as it was.
    """
    pointers = _pointers(spark, tables_dir)
    last = _last_pointer(spark, pointers)
    spark.createDataFrame([((last.number if last else 0) + 1, path)], POINTER_SCHEMA).coalesce(1).write.mode(
        "append").json(pointers)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The written feature table (partition columns restored)."""
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path).select(*FEATURE_TABLE_COLUMNS)


FLIGHT_FEATURE_TABLE_WRITE_SQL = f"""WITH {DATASETS_SQL_CTE}
SELECT 'flight' AS feature_set, split, origin, flight_date, label,
       [month, day_of_month, day_of_week, dep_hour, distance, days_from_holiday] AS features FROM flight_dataset
UNION ALL
SELECT 'flight_weather', split, origin, flight_date, label,
       [month, day_of_month, day_of_week, dep_hour, distance, days_from_holiday, awnd, prcp, snow, tmax, tmin]
FROM flight_weather_dataset"""


def flight_feature_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labeled flight-only and flight-plus-weather sets as a partitioned table, make it current and read it back."""
    path = write_feature_table(spark, tables_dir)
    publish_feature_table(spark, tables_dir, path)
    return read_feature_table(spark, path)


def _dataset_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """New folder for one run's output; results of earlier runs stay readable."""
    return work_path(spark, "datasets", stable_name(tables_dir), name, run_id())


def write_flight_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the flight-only train and test sets and the quarantine, each a ``split`` of one table, in one scan.

    The quarantine holds the operated hub lines that cannot become features,
    with the first reason and where they came from; the job never fails on a bad value.
    """
    out_dir = out_dir or _dataset_dir(spark, tables_dir, "flight")
    bad = F.col("reason").isNotNull()
    lines = with_flight_reason(base.hub_rows(spark, tables_dir)).select(
        *feature_columns(), "reason", *[F.when(bad, F.col(c)).alias(c) for c in ("source_file", "loaded_at")])
    split = F.when(bad, "quarantine").otherwise(base.split_column()).alias("split")
    lines.select(split, "origin", "flight_date", delay_label(F.col("dep_delay")).alias("label"), *FLIGHT_FEATURES,
                 "reason", "source_file", "loaded_at").where("split is not null").write.mode("overwrite").partitionBy(
        "split").parquet(f"{out_dir}/sets")
    return out_dir


def write_flight_weather_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the joined flight-plus-weather train/test sets and the weather quarantine table."""
    out_dir = out_dir or _dataset_dir(spark, tables_dir, "flight_weather")
    weather = base.weather_scan(spark, tables_dir, keep=("station", "source_file"))
    weather_quarantine(weather).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    base.flight_weather_dataset_rows(spark, tables_dir).write.mode("overwrite").partitionBy("split").parquet(
        f"{out_dir}/sets")
    return out_dir


def written_sets(rows: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Write labeled sets, one folder per split, to a new folder of this run, and return what was written."""
    path = f"{_dataset_dir(rows.sparkSession, tables_dir, name)}/sets"
    rows.write.partitionBy("split").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def flight_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the labeled flight-only sets; returns the written sets."""
    out_dir = write_flight_dataset(spark, tables_dir)
    return spark.read.parquet(f"{out_dir}/sets").where(F.col("split") != "quarantine").select(
        "split", "origin", "flight_date", "label", *FLIGHT_FEATURES)


def flight_weather_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the labeled flight-plus-weather sets; returns the written sets."""
    out_dir = write_flight_weather_dataset(spark, tables_dir)
    return spark.read.parquet(f"{out_dir}/sets").select(
        "split", "origin", "flight_date", "label", *FLIGHT_WEATHER_FEATURES)


def flight_row_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flight quarantine table (invalid operated hub lines with their reason) and return it."""
    path = f"{_dataset_dir(spark, tables_dir, 'flight_quarantine')}"
    flight_quarantine(base.hub_rows(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("source_file", "loaded_at", "origin", "reason")


def weather_row_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the weather quarantine table (unreadable weather lines with their reason) and return it."""
    path = f"{_dataset_dir(spark, tables_dir, 'weather_quarantine')}"
    weather = base.weather_scan(spark, tables_dir, keep=("station", "source_file"))
    weather_quarantine(weather).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("station", "airport_code", "source_file", "loaded_at", "reason")


def feature_set_rows(table: DataFrame, feature_set: str) -> DataFrame:
    """One feature set's rows; the partition filter prunes the other set's files."""
    return table.where(F.col("feature_set") == feature_set)
