"""Cleaning jobs against their reference SQL on the small and the odd tables."""

import pytest

from aloft.plans import cleaning, tables
from tests.sqlcheck import assert_same_rows, duckdb_connection

CASES = [
    ("flight_csv_scan", cleaning.flight_csv_scan, cleaning.FLIGHT_CSV_SCAN_SQL),
    ("weather_csv_scan", cleaning.weather_csv_scan, cleaning.WEATHER_CSV_SCAN_SQL),
    ("operated_flights", cleaning.operated_flights, cleaning.OPERATED_FLIGHTS_SQL),
    ("hub_flights", cleaning.hub_flights, cleaning.HUB_FLIGHTS_SQL),
    ("flight_row_validation", cleaning.flight_row_validation, cleaning.FLIGHT_ROW_VALIDATION_SQL),
    ("weather_row_validation", cleaning.weather_row_validation, cleaning.WEATHER_ROW_VALIDATION_SQL),
    ("flight_row_validation_job", tables.flight_row_validation_job, cleaning.FLIGHT_ROW_VALIDATION_SQL),
    ("weather_row_validation_job", tables.weather_row_validation_job, cleaning.WEATHER_ROW_VALIDATION_SQL),
    ("flight_features", cleaning.flight_features, cleaning.FLIGHT_FEATURES_SQL),
    ("weather_features", cleaning.weather_features, cleaning.WEATHER_FEATURES_SQL),
    ("flight_weather_join", cleaning.flight_weather_join, cleaning.FLIGHT_WEATHER_JOIN_SQL),
    ("flight_weather_daily_mean_join", cleaning.flight_weather_daily_mean_join,
     cleaning.FLIGHT_WEATHER_DAILY_MEAN_JOIN_SQL),
    ("departure_hour", cleaning.departure_hour, cleaning.DEPARTURE_HOUR_SQL),
    ("date_key", cleaning.date_key, cleaning.DATE_KEY_SQL),
    ("holiday_distance", cleaning.holiday_distance, cleaning.HOLIDAY_DISTANCE_SQL),
    ("delay_label", cleaning.delay_label, cleaning.DELAY_LABEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    con = duckdb_connection(tables)
    n = assert_same_rows(job(spark, tables), con, sql)
    assert n > 0
