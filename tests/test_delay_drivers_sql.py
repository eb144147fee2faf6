"""Sets with more causes of delay against their reference SQL, which compares every pair of rows."""

import pytest

from aloft.plans import aircraft_delays
from aloft.plans import delay_drivers as drivers
from tests.sqlcheck import assert_same_rows, duckdb_connection

CASES = [
    ("inbound_aircraft_dataset", drivers.inbound_aircraft_dataset, drivers.INBOUND_AIRCRAFT_DATASET_SQL),
    ("recent_hub_delay_dataset", drivers.recent_hub_delay_dataset, drivers.RECENT_HUB_DELAY_DATASET_SQL),
    ("flight_nearest_weather_dataset", drivers.flight_nearest_weather_dataset, drivers.FLIGHT_NEAREST_WEATHER_DATASET_SQL),
    ("aircraft_delay_chains", aircraft_delays.aircraft_delay_chains, aircraft_delays.AIRCRAFT_DELAY_CHAINS_SQL),
    ("delay_root_causes", aircraft_delays.delay_root_causes, aircraft_delays.DELAY_ROOT_CAUSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert assert_same_rows(job(spark, tables), duckdb_connection(tables), sql) > 0
