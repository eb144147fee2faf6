"""Analytics, audit and delivery jobs against their reference SQL."""

import pytest

from aloft.plans import analytics as A
from aloft.plans import deliveries as D
from tests.sqlcheck import assert_same_rows, duckdb_connection

CASES = [
    ("delay_rate_by_airport_month", A.delay_rate_by_airport_month, A.DELAY_RATE_BY_AIRPORT_MONTH_SQL),
    ("delay_rate_by_hour", A.delay_rate_by_hour, A.DELAY_RATE_BY_HOUR_SQL),
    ("delay_rate_by_weekday", A.delay_rate_by_weekday, A.DELAY_RATE_BY_WEEKDAY_SQL),
    ("delay_rate_by_holiday_distance", A.delay_rate_by_holiday_distance, A.DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL),
    ("delay_rate_by_weather", A.delay_rate_by_weather, A.DELAY_RATE_BY_WEATHER_SQL),
    ("delay_histogram", A.delay_histogram, A.DELAY_HISTOGRAM_SQL),
    ("daily_airport_summary", A.daily_airport_summary, A.DAILY_AIRPORT_SUMMARY_SQL),
    ("duplicate_weather_days", A.duplicate_weather_days, A.DUPLICATE_WEATHER_DAYS_SQL),
    ("weather_coverage", A.weather_coverage, A.WEATHER_COVERAGE_SQL),
    ("cancellation_counts", A.cancellation_counts, A.CANCELLATION_COUNTS_SQL),
    ("join_row_loss", A.join_row_loss, A.JOIN_ROW_LOSS_SQL),
    ("late_flight_records", A.late_flight_records, A.LATE_FLIGHT_RECORDS_SQL),
    ("load_audit", A.load_audit, A.LOAD_AUDIT_SQL),
    ("weather_monthly_summary", A.weather_monthly_summary, A.WEATHER_MONTHLY_SUMMARY_SQL),
    ("delay_rate_by_carrier", A.delay_rate_by_carrier, A.DELAY_RATE_BY_CARRIER_SQL),
    ("flight_record_dedup", D.flight_record_dedup, D.FLIGHT_RECORD_DEDUP_SQL),
    ("flight_latest_version", D.flight_latest_version, D.FLIGHT_LATEST_VERSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    con = duckdb_connection(tables)
    n = assert_same_rows(job(spark, tables), con, sql)
    assert n > 0


def test_quantiles_within_rank_error(spark, odd_dir):
    """Each estimate lies within 1% of n in rank of the requested quantile (brute force in DuckDB)."""
    con = duckdb_connection(odd_dir)
    from aloft.plans.base import FLIGHT_SCAN_SQL_CTE
    exact = con.execute(f"WITH {FLIGHT_SCAN_SQL_CTE} SELECT origin, year, list(dep_delay ORDER BY dep_delay) "
                        "FROM flight_features GROUP BY origin, year").fetchall()
    sorted_by_group = {(o, y): v for o, y, v in exact}
    rows = A.approx_delay_quantiles(spark, odd_dir).collect()
    assert len(rows) == len(sorted_by_group)
    for r in rows:
        values = sorted_by_group[(r.origin, r.year)]
        n = len(values)
        assert r.n_flights == n
        assert r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank_le = sum(1 for v in values if v <= est)
            rank_lt = sum(1 for v in values if v < est)
            target = q * n
            assert rank_lt - 0.01 * n <= target <= rank_le + 0.01 * n, (r, q, est)


def test_distinct_tails_close_to_exact(spark, odd_dir):
    con = duckdb_connection(odd_dir)
    exact = {(c, y): (n, t) for c, y, n, t in con.execute(A.APPROX_DISTINCT_TAILS_EXACT_SQL).fetchall()}
    rows = A.approx_distinct_tails(spark, odd_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, t = exact[(r.unique_carrier, r.year)]
        assert r.n_lines == n
        if t >= 100:
            assert abs(r.tails_estimate - t) <= 0.05 * t
        else:
            assert abs(r.tails_estimate - t) <= 2
