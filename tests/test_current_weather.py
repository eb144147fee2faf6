"""The table of current flights and their weather, whatever the order in which lines arrive."""

import datetime as dt
import os

import pytest

from aloft.streaming import current_weather as cw
from tests.sqlcheck import assert_same_rows, duckdb_connection
from tests.test_streaming import _deliver


@pytest.fixture()
def landing(tmp_path):
    for name in ("flights", "weather"):
        (tmp_path / name).mkdir()
    return tmp_path


@pytest.mark.parametrize("order", [((0, 1), (), (2,), (0, 1, 2)), ((2,), (0, 2), (1, 0), (1,))])
def test_any_order_and_replays_give_the_same_rows(spark, landing, odd_dir, order):
    """Flights before weather and the other way round, in several runs; then everything again."""
    def run(checkpoint):
        cw.stream_current_weather(spark, str(landing / "flights"), str(landing / "weather"), str(landing / "tables"),
                                  str(landing / checkpoint), 2)

    for flights, weather in zip(order[::2], order[1::2], strict=True):
        _deliver(os.path.join(odd_dir, "flight_records.parquet"), str(landing / "flights"), 3, flights)
        _deliver(os.path.join(odd_dir, "weather_daily.parquet"), str(landing / "weather"), 3, weather)
        run("checkpoint")
    con = duckdb_connection(odd_dir)
    table = cw.CurrentFlightWeather(spark, str(landing / "tables"))
    assert assert_same_rows(table.read(), con, cw.CURRENT_FLIGHT_WEATHER_SQL) > 0
    run("another checkpoint")
    assert_same_rows(table.read(), con, cw.CURRENT_FLIGHT_WEATHER_SQL)


def test_corrections_change_written_flights(spark, tmp_path):
    """Lines made up for the test: a late weather line, a corrected flight line, then a cancellation."""
    table = cw.CurrentFlightWeather(spark, str(tmp_path / "tables"))

    def flight(loaded, **fields):
        row = dict.fromkeys(cw.FLIGHT_LINE_SCHEMA.names) | {
            "year": "2007", "month": "1", "day_of_month": "5", "day_of_week": "5", "crs_dep_time": "930", "dep_delay": "3",
            "unique_carrier": "AA", "flight_num": "1", "origin": "ORD", "dest": "LAX", "distance": "1745", "cancelled": "0",
            "source_file": "a", "loaded_at": dt.datetime(2007, 2, loaded)} | fields
        return spark.createDataFrame([tuple(row.values())], cw.FLIGHT_LINE_SCHEMA)

    def weather(prcp, loaded):
        row = ("S1", "Station", "1/5/07", "5.0", prcp, "0.0", "40", "30", "ORD", "w", dt.datetime(2007, 2, loaded))
        return spark.createDataFrame([row], cw.WEATHER_LINE_SCHEMA)

    no_flight, no_weather = flight(1).limit(0), weather("0", 1).limit(0)
    seen = []
    for batch in ((flight(1), no_weather), (no_flight, weather("0.50", 1)), (flight(3, dep_delay="20"), no_weather),
                  (flight(2, dep_delay="99"), weather("0.70", 2)), (flight(4, cancelled="1", dep_delay="NA"), no_weather),
                  (flight(3, dep_delay="20"), weather("0.70", 2))):
        table.apply(*batch)
        seen.append([(r.dep_delay, r.label, r.prcp) for r in table.read().collect()])
    assert seen == [[(3.0, 0.0, None)], [(3.0, 0.0, 0.5)], [(20.0, 1.0, 0.5)], [(20.0, 1.0, 0.7)], [], []]
