"""Streaming jobs run over a whole table equal their batch reference SQL."""

import pytest

from aloft.plans import deliveries
from aloft.streaming import current_weather, jobs
from tests.sqlcheck import assert_same_rows, duckdb_connection

CASES = [
    ("flight_incremental_ingest", jobs.flight_incremental_ingest, jobs.FLIGHT_INCREMENTAL_INGEST_SQL),
    ("streaming_daily_delay_counts", jobs.streaming_daily_delay_counts, jobs.STREAMING_DAILY_DELAY_COUNTS_SQL),
    ("streaming_weather_enrichment", jobs.streaming_weather_enrichment, jobs.STREAMING_WEATHER_ENRICHMENT_SQL),
    ("streaming_flight_dedup", jobs.streaming_flight_dedup, jobs.STREAMING_FLIGHT_DEDUP_SQL),
    ("weather_daily_upsert", jobs.weather_daily_upsert, jobs.WEATHER_DAILY_UPSERT_SQL),
    ("current_flight_weather", current_weather.current_flight_weather, current_weather.CURRENT_FLIGHT_WEATHER_SQL),
    ("flight_latest_version_upsert", jobs.flight_latest_version_upsert, deliveries.FLIGHT_LATEST_VERSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, small_dir, name, job, sql):
    con = duckdb_connection(small_dir)
    assert assert_same_rows(job(spark, small_dir), con, sql) > 0
    # Running again resumes from the checkpoint and adds nothing.
    assert assert_same_rows(job(spark, small_dir), con, sql) > 0
