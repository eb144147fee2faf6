"""Dataset, moment and rule-metric jobs against their reference SQL."""

import pytest

from aloft.plans import cleaning, datasets, tables
from tests.sqlcheck import assert_same_rows, duckdb_connection

CASES = [
    ("flight_dataset", datasets.flight_dataset, datasets.FLIGHT_DATASET_SQL),
    ("flight_weather_dataset", datasets.flight_weather_dataset, datasets.FLIGHT_WEATHER_DATASET_SQL),
    ("feature_vector", datasets.feature_vector, datasets.FEATURE_VECTOR_SQL),
    ("temporal_split", datasets.temporal_split, datasets.TEMPORAL_SPLIT_SQL),
    ("feature_preview", datasets.feature_preview, datasets.FEATURE_PREVIEW_SQL),
    ("class_balance", datasets.class_balance, datasets.CLASS_BALANCE_SQL),
    ("feature_moments", datasets.feature_moments, datasets.FEATURE_MOMENTS_SQL),
    ("feature_moments_by_split", datasets.feature_moments_by_split, datasets.FEATURE_MOMENTS_BY_SPLIT_SQL),
    ("standardized_features", datasets.standardized_features, datasets.STANDARDIZED_FEATURES_SQL),
    ("training_set_previews", datasets.training_set_previews, datasets.TRAINING_SET_PREVIEWS_SQL),
    ("confusion_counts", datasets.confusion_counts, datasets.CONFUSION_COUNTS_SQL),
    ("classification_metrics", datasets.classification_metrics, datasets.CLASSIFICATION_METRICS_SQL),
    ("metrics_report", datasets.metrics_report, datasets.METRICS_REPORT_SQL),
    ("majority_baseline_metrics", datasets.majority_baseline_metrics, datasets.MAJORITY_BASELINE_METRICS_SQL),
    ("flight_feature_table_write", tables.flight_feature_table_write, tables.FLIGHT_FEATURE_TABLE_WRITE_SQL),
    ("flight_dataset_job", tables.flight_dataset_job, datasets.FLIGHT_DATASET_SQL),
    ("flight_weather_dataset_job", tables.flight_weather_dataset_job, datasets.FLIGHT_WEATHER_DATASET_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    con = duckdb_connection(tables)
    n = assert_same_rows(job(spark, tables), con, sql)
    assert n > 0


def test_flight_sets_and_quarantine_hold_every_line(spark, odd_dir, tmp_path):
    written = spark.read.parquet(f"{tables.write_flight_dataset(spark, odd_dir, str(tmp_path / 'out'))}/sets")
    bad = written.where("split = 'quarantine'").select("source_file", "loaded_at", "origin", "reason")
    assert assert_same_rows(bad, duckdb_connection(odd_dir), cleaning.FLIGHT_ROW_VALIDATION_SQL) > 0
