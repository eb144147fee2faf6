"""Recovered flight lines against reference SQL and against lines made up for the test."""

import pytest

from aloft.operators.repair import repaired_flight_features, usual_distances
from aloft.plans.repairs import FLIGHT_LINE_REPAIR_SQL, flight_line_repair
from tests.sqlcheck import assert_same_rows, duckdb_connection

SCHEMA = ("year int, month int, day_of_month int, day_of_week int, crs_dep_time int, dep_delay double, origin string, "
          "distance double, cancelled string, dest string, arr_delay string, actual_elapsed_time string, crs_elapsed_time string")
VALID = dict(year=2007, month=3, day_of_month=5, day_of_week=1, crs_dep_time=930, dep_delay=4.0, origin="ORD", distance=600.0,
             cancelled="0", dest="ATL", arr_delay="10", actual_elapsed_time="100", crs_elapsed_time="95")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_repairs_match_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(flight_line_repair(spark, tables), duckdb_connection(tables), FLIGHT_LINE_REPAIR_SQL)


def repair(spark, *changes):
    flights = spark.createDataFrame([tuple((VALID | c).values()) for c in changes], SCHEMA)
    return repaired_flight_features(flights, usual_distances(flights)).collect()


@pytest.mark.parametrize("change,repairs", [
    ({"origin": " ord "}, ["origin"]),
    ({"cancelled": "0.00 "}, ["cancelled"]),
    ({"day_of_week": None}, ["day_of_week"]),
    ({"dep_delay": None}, ["dep_delay"]),
    ({"distance": None, "dest": "atl"}, ["distance"]),
    ({"origin": "Ord", "cancelled": "-0", "day_of_week": None, "dep_delay": None, "distance": None},
     ["origin", "cancelled", "day_of_week", "dep_delay", "distance"]),
])
def test_each_repair(spark, change, repairs):
    row, = repair(spark, {}, change)
    assert row.repairs == repairs
    assert (row.origin, row.day_of_week, row.distance) == ("ORD", 1.0, 600.0)
    assert row.dep_delay == (5.0 if "dep_delay" in repairs else 4.0)


@pytest.mark.parametrize("change", [
    {}, {"cancelled": "1"}, {"cancelled": None}, {"origin": "SFO "}, {"origin": None}, {"day_of_month": 32, "day_of_week": None},
    {"dep_delay": None, "arr_delay": "NA"}, {"distance": None, "dest": "LGA"}, {"distance": None, "dest": None},
    {"crs_dep_time": None, "origin": "ord"},
])
def test_nothing_to_repair_or_beyond_repair(spark, change):
    assert repair(spark, {}, change) == []


def test_usual_distance_is_the_most_frequent_then_the_least(spark):
    distances = (700.0, 600.0, 700.0, 600.0, 500.0, None)
    row, = repair(spark, *[{"distance": d} for d in distances])
    assert row.distance == 600.0
