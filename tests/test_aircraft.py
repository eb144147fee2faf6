"""Legs linked to those before them, and how rows are dealt out for it (rows are made up for the tests)."""

import contextlib
import io

from pyspark.sql import functions as F

from aloft.operators.aircraft import followed
from aloft.plans import aircraft_delays


def plan_of(rows) -> str:
    """Physical plan as text, from the result down to the scan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows.explain()
    return out.getvalue()


def test_paths_end_at_nodes_without_a_row(spark):
    rows = spark.createDataFrame([(i, i - 1, f"{i - 1}") for i in range(1, 8)] + [(20, None, "20")], "node int, up int, first string")
    got = followed(rows, {"first": F.col("above.first")}, lambda step: step.localCheckpoint())
    assert {r.node: r.first for r in got.collect()} == {**{i: "0" for i in range(1, 8)}, 20: "20"}


def test_lines_are_dealt_out_by_leg_before_they_are_sorted(spark, small_dir):
    above, below = plan_of(aircraft_delays.flight_legs(spark, small_dir)).split("Exchange")
    assert "Sort" in above and "Sort" not in below


def test_only_legs_with_late_aircraft_minutes_are_traced(spark, small_dir, monkeypatch):
    seen = []

    def watched(nodes, merged, save):
        seen.append(nodes.where(F.col("minutes")[4] <= 0).count())
        return followed(nodes, merged, save)

    monkeypatch.setattr(aircraft_delays, "followed", watched)
    assert aircraft_delays.delay_root_causes(spark, small_dir).count() > 0
    assert seen == [0]
