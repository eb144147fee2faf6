"""Retraining, tuning, calibration and the paired test of weather: exact parts against plain versions, the rest by its laws."""

import datetime as dt
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aloft.operators.ranking import area_under_curve
from aloft.plans import base, model_tests
from aloft.streaming.current_weather import CURRENT_FLIGHT_WEATHER_SQL, current_rows
from tests.sqlcheck import assert_same_rows, duckdb_connection


def test_area_under_curve_counts_all_pairs(spark):
    r = random.Random(2)
    rows = [(g, float(r.random() < 0.3), r.choice([0.0, 1.0, 0.25, 0.2500001, r.random()])) for g in "ab" for _ in range(300)]
    rows += [("c", 1.0, 0.5), ("c", 1.0, 0.7)]
    got = {x.g: x.auc for x in area_under_curve(spark.createDataFrame(rows, "g string, label double, probability double"), ("g",)).collect()}
    for group in "ab":
        late = [p for g, y, p in rows if g == group and y]
        on_time = [p for g, y, p in rows if g == group and not y]
        won = sum((a > b) + (a == b) / 2 for a in late for b in on_time)
        assert got[group] == pytest.approx(won / len(late) / len(on_time), abs=1e-12)
    assert got["c"] is None


def test_current_rows_equal_sql(spark, odd_dir):
    rows = current_rows(base.flight_lines(spark, odd_dir), base.weather_lines(spark, odd_dir))
    assert assert_same_rows(rows, duckdb_connection(odd_dir), CURRENT_FLIGHT_WEATHER_SQL) > 0


def test_paired_counts_add_up(spark, small_dir):
    rows = model_tests.paired_weather_test(spark, small_dir).collect()
    assert sorted(r.model for r in rows) == ["decision_tree", "linear_svm", "logistic_regression", "random_forest"]
    for r in rows:
        assert r.both_right + r.only_flight_right + r.only_weather_right + r.both_wrong == r.n_test > 0
        assert (r.n_train, r.n_test, r.n_late) == (rows[0].n_train, rows[0].n_test, rows[0].n_late)
        assert r.accuracy_gain == pytest.approx((r.only_weather_right - r.only_flight_right) / r.n_test)


def test_backtest_uses_only_delivered_flights(spark, small_dir, tmp_path):
    rows = {r.month: r for r in model_tests.monthly_retraining_backtest(spark, small_dir).collect()}
    features = base.flight_feature_rows(spark, small_dir, keep=("loaded_at",)).toPandas()
    assert sum(r.n_test for r in rows.values()) == (features.year == 2008).sum()
    for month, r in rows.items():
        start = dt.datetime(2008, month, 1)
        assert r.n_train == ((features.flight_date < start.date()) & (features.loaded_at < start)).sum()
        assert r.tp + r.fn == r.n_late and r.tp + r.tn + r.fp + r.fn == r.n_test
    # Without the lines loaded from June 2008 on, the models of the months up to June are the same.
    lines = pq.read_table(f"{small_dir}/flight_records.parquet").to_pandas()
    june = dt.datetime(2008, 6, 1)
    kept = lines[(lines.loaded_at < june) | ((lines.year == "2008") & (lines.month == "6"))]
    spark.createDataFrame(kept, base.flight_lines(spark, small_dir).schema).coalesce(1).write.parquet(f"{tmp_path}/flight_records.parquet")
    again = {r.month: r for r in model_tests.monthly_retraining_backtest(spark, str(tmp_path)).collect()}
    assert again[6].n_train == rows[6].n_train and again[6].log_loss == pytest.approx(rows[6].log_loss, abs=1e-6)


def test_forest_tuning_chooses_the_best(spark, small_dir):
    rows = model_tests.forest_tuning(spark, small_dir).collect()
    chosen, = [r for r in rows if r.chosen]
    assert chosen.validation_auc == max(r.validation_auc for r in rows)
    assert {(r.trees, r.depth) for r in rows if r.test_auc is not None} == {(10, 4), (chosen.trees, chosen.depth)}
    assert all(0 <= r.validation_auc <= 1 for r in rows)


def test_delay_drivers_see_the_same_rows(spark, small_dir):
    rows = model_tests.delay_driver_test(spark, small_dir).collect()
    features = base.flight_dataset_rows(spark, small_dir).groupBy("split").count().collect()
    assert len({(r.model, r.feature_set) for r in rows}) == 10
    assert {(r.n_train, r.n_test) for r in rows} == {tuple(dict(features)[s] for s in ("train", "test"))}
    assert all(0 < r.auc < 1 and np.isfinite(r.log_loss) for r in rows)


def plain_isotonic(p, y):
    """Pool adjacent violators over rows sorted by score, equal scores together."""
    blocks = []
    for value in np.unique(p):
        blocks.append([y[p == value].sum(), (p == value).sum(), [value]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, values = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + values]
    return {v: total / n for total, n, values in blocks for v in values}


def test_calibration_equals_plain_isotonic_regression(spark):
    r = np.random.default_rng(4)
    p = np.round(r.random(400), 2)
    y = (r.random(400) < p**2).astype(float)
    train = spark.createDataFrame(list(zip(p.tolist(), y.tolist())), "p double, label double")
    expected = plain_isotonic(np.append(p, [p.min(), p.max()]), np.append(y, [1.0, 0.0]))
    got = {x.p: x.calibrated_p for x in model_tests.fit_calibration(train).transform(train).collect()}
    assert got == pytest.approx({v: expected[v] for v in got})


def test_calibration_improves_the_fit_on_training_rows(spark, small_dir):
    rows = {(r.split, r.calibrated): r for r in model_tests.probability_calibration(spark, small_dir).collect()}
    assert set(rows) == {(s, c) for s in ("train", "test") for c in (False, True)}
    assert rows["train", True].brier <= rows["train", False].brier
    assert all(np.isfinite(r.log_loss) and r.n_rows > 0 for r in rows.values())
