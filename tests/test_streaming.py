"""Streaming jobs: stopped and restarted over several deliveries, they equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aloft.plans import base, cleaning, deliveries
from aloft.plans.datasets import FLIGHT_SCAN_SQL_CTE
from aloft.sources.layouts import FLIGHT_LINE_SCHEMA
from aloft.streaming import jobs
from tests.sqlcheck import assert_same_rows, duckdb_connection, normalized_rows


def _deliver(table_file, landing, parts, which):
    """Write row-order chunks ``which`` of a table as separate files of a landing folder."""
    table = pq.read_table(table_file)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in which:
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(landing, f"part-{i:03d}.parquet"))


@pytest.fixture()
def flight_landing(tmp_path, odd_dir):
    landing = tmp_path / "flights"
    landing.mkdir()
    return str(landing), os.path.join(odd_dir, "flight_records.parquet")


def _rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def _run_in_two_deliveries(flight_landing, run):
    landing, source = flight_landing
    _deliver(source, landing, 4, [0, 1])
    run(landing)
    _deliver(source, landing, 4, [2, 3])
    run(landing)
    run(landing)


def test_ingest_exactly_once(spark, tmp_path, flight_landing, odd_dir):
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _run_in_two_deliveries(flight_landing, lambda src: jobs.ingest_flights(spark, src, sink, ck, 1))
    got = spark.read.parquet(sink).select(*jobs.SCAN_COLUMNS)
    assert _rows(got) == _rows(cleaning.flight_csv_scan(spark, odd_dir))


def test_daily_counts_equal_batch(spark, tmp_path, flight_landing, odd_dir):
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _run_in_two_deliveries(flight_landing, lambda src: jobs.stream_daily_counts(spark, src, table, ck, 1))
    con = duckdb_connection(odd_dir)
    sql = (f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT origin, flight_date, CAST(count(*) AS BIGINT) AS n_flights, "
           "CAST(count_if(dep_delay >= 15) AS BIGINT) AS n_late, max(loaded_at) AS last_loaded_at "
           "FROM flight_features GROUP BY origin, flight_date")
    assert assert_same_rows(jobs.read_daily_counts(spark, table), con, sql) > 0


def test_enrichment_equals_join(spark, tmp_path, flight_landing, odd_dir):
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    weather = base.weather_feature_rows(spark, odd_dir)
    _run_in_two_deliveries(flight_landing, lambda src: jobs.stream_enrichment(spark, src, weather, sink, ck, 1))
    got = spark.read.parquet(sink).select("origin", "flight_date", "dep_delay", "awnd", "prcp", "snow", "tmax", "tmin")
    want = cleaning.flight_weather_join(spark, odd_dir).select(
        "origin", "flight_date", "dep_delay", "awnd", "prcp", "snow", "tmax", "tmin")
    assert _rows(got) == _rows(want)


def test_dedup_equals_batch_dedup(spark, tmp_path, flight_landing, odd_dir):
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _run_in_two_deliveries(flight_landing, lambda src: jobs.stream_dedup(spark, src, table, ck, 1))
    got = spark.read.parquet(table).select(*deliveries.LINE_COLUMNS)
    want = deliveries.flight_record_dedup(spark, odd_dir).drop("copies")
    assert _rows(got) == _rows(want)


def test_dedup_replayed_batch_adds_nothing(spark, tmp_path, flight_landing):
    landing, source = flight_landing
    _deliver(source, landing, 2, [0, 1])
    table = str(tmp_path / "table")
    jobs.stream_dedup(spark, landing, table, str(tmp_path / "ck1"))
    before = spark.read.parquet(table).count()
    # A fresh checkpoint replays every delivered file; the table must not change.
    jobs.stream_dedup(spark, landing, table, str(tmp_path / "ck2"))
    assert spark.read.parquet(table).count() == before


def test_dedup_writes_about_one_file_per_load_day(spark, tmp_path, flight_landing):
    landing, source = flight_landing
    _deliver(source, landing, 1, [0])
    table, setting = str(tmp_path / "table"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # as with more lines than one task takes
    try:
        jobs.stream_dedup(spark, landing, table, str(tmp_path / "ck"))
    finally:
        spark.conf.unset(setting)
    days = spark.read.parquet(table).select("load_date").distinct().count()
    assert len(spark.read.parquet(table).inputFiles()) <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_weather_upsert_keeps_latest(spark, tmp_path, odd_dir):
    landing = tmp_path / "weather"
    landing.mkdir()
    source = os.path.join(odd_dir, "weather_daily.parquet")
    table = str(tmp_path / "table")
    _deliver(source, str(landing), 3, [0])
    jobs.stream_weather_upsert(spark, str(landing), table, str(tmp_path / "ck"), 1)
    _deliver(source, str(landing), 3, [1, 2])
    jobs.stream_weather_upsert(spark, str(landing), table, str(tmp_path / "ck"), 1)
    # Applying everything again, in one batch, changes nothing.
    jobs.stream_weather_upsert(spark, str(landing), table, str(tmp_path / "ck_again"))
    con = duckdb_connection(odd_dir)
    assert assert_same_rows(jobs.read_weather_table(spark, table), con, jobs.WEATHER_DAILY_UPSERT_SQL) > 0


def test_streaming_scoring_uses_saved_model(spark, tmp_path, flight_landing, small_dir):
    from pyspark.ml import PipelineModel

    from aloft.plans.experiments import fit_baseline
    landing, _ = flight_landing
    source = os.path.join(small_dir, "flight_records.parquet")
    _deliver(source, landing, 2, [0, 1])
    model_path = jobs.baseline_model_path(spark, small_dir)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    jobs.stream_scores(spark, landing, model_path, sink, ck, 1)
    got = spark.read.parquet(sink)
    features = cleaning.flight_features(spark, small_dir)
    assert got.count() == features.count()
    weights = [float(v) for v in PipelineModel.load(model_path).stages[-1].coefficients]
    assert weights == pytest.approx(fit_baseline(spark, small_dir)[0], rel=1e-6)
    assert got.where("(label = 1.0) != (dep_delay >= 15)").count() == 0


def test_flight_versions_upsert_equals_batch(spark, tmp_path, flight_landing, odd_dir):
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _run_in_two_deliveries(flight_landing, lambda src: jobs.stream_flight_versions(spark, src, table, ck, 1))
    con = duckdb_connection(odd_dir)
    assert assert_same_rows(jobs.read_flight_versions(spark, table), con, deliveries.FLIGHT_LATEST_VERSION_SQL) > 0


def test_flight_versions_are_dealt_out_once_before_they_are_sorted(spark, tmp_path, capsys):
    rows = [("1", "N1", "a.csv", "10"), ("1", "N1", "a.csv", "12"), ("2", "N1", "b.csv", "7")]  # made up for the test
    table = str(tmp_path / "table")
    named = spark.createDataFrame(rows, "flight_num string, unique_carrier string, input_file string, dep_delay string")
    lines = named.select(*[F.col(c.name) if c.name in named.columns else F.lit("1").alias(c.name) for c in FLIGHT_LINE_SCHEMA[:-1]],
                         F.to_timestamp_ntz(F.lit("2008-01-02 00:00:00")).alias("loaded_at"), "input_file")
    jobs.merge_flight_versions(lines, table)
    current = jobs.read_flight_versions(spark, table)
    assert {(r.flight_num, r.dep_delay, r.versions) for r in current.collect()} == {("1", "12", 2), ("2", "7", 1)}
    capsys.readouterr()
    current.explain("simple")
    above, below = capsys.readouterr().out.split("== Initial Plan ==")[-1].split("Exchange")
    assert "Sort" in above and "Sort" not in below


def test_replaying_lines_with_a_new_checkpoint_changes_no_keyed_table(spark, tmp_path, flight_landing, odd_dir):
    landing, _ = flight_landing
    _deliver(os.path.join(odd_dir, "flight_records.parquet"), landing, 3, [0, 1, 2])
    versions, counts = str(tmp_path / "versions"), str(tmp_path / "counts")
    jobs.stream_flight_versions(spark, landing, versions, str(tmp_path / "a"), 1)
    jobs.stream_daily_counts(spark, landing, counts, str(tmp_path / "b"), 1)
    before = sorted(map(str, jobs.read_flight_versions(spark, versions).collect()))
    days = sorted(map(str, jobs.read_daily_counts(spark, counts).collect()))
    jobs.stream_flight_versions(spark, landing, versions, str(tmp_path / "c"), 2)
    jobs.stream_daily_counts(spark, landing, counts, str(tmp_path / "d"), 2)
    assert sorted(map(str, jobs.read_flight_versions(spark, versions).collect())) == before
    assert sorted(map(str, jobs.read_daily_counts(spark, counts).collect())) == days
    jobs.compact_flight_versions(spark, versions, str(tmp_path / "compact"))
    assert sorted(map(str, jobs.read_flight_versions(spark, str(tmp_path / "compact")).collect())) == before


def test_an_unreadable_table_is_an_error(spark, tmp_path, flight_landing, small_dir):
    landing, _ = flight_landing
    source = os.path.join(small_dir, "flight_records.parquet")
    _deliver(source, landing, 1, [0])
    day = pq.read_table(source, columns=["loaded_at"])["loaded_at"][0].as_py().date()
    table = tmp_path / "table" / f"load_date={day}"
    table.mkdir(parents=True)
    (table / "part-0.parquet").write_bytes(b"no parquet file, made up for this test")
    with pytest.raises(Exception):
        jobs.stream_dedup(spark, landing, str(tmp_path / "table"), str(tmp_path / "ck"))
