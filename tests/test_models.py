"""Model jobs: optimality against exact NumPy solvers and the counting laws."""

import math

import numpy as np
import pytest

from aloft.config import FLIGHT_FEATURES, FLIGHT_WEATHER_FEATURES
from aloft.plans import datasets, experiments
from tests.sqlcheck import duckdb_connection


def _train_matrix(tables, sql, features):
    con = duckdb_connection(tables)
    df = con.execute(f"SELECT label, {', '.join(features)} FROM ({sql}) WHERE split = 'train'").fetchdf()
    return df[list(features)].to_numpy(float), df["label"].to_numpy(float)


def _logistic_newton(x, y, iters=100):
    """Unpenalized, no-intercept logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess, grad)
        w = w + step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def _svm_distance_bound(x, y, w, reg=1.0, margin_tol=1e-7):
    """Upper bound on |w - w*| for the regularized hinge objective, from the duality gap.

    The objective is reg-strongly convex, so |w - w*|^2 <= 2 (P(w) - P*) / reg
    <= 2 (P(w) - D(beta)) / reg for any dual-feasible beta.  beta is built
    from w: 1/n on margin violators, 0 beyond the margin, and on the margin
    the bounded least-squares fit of the stationarity condition.
    """
    n = len(y)
    s = 2 * y - 1
    m = s * (x @ w)
    primal = np.mean(np.maximum(0.0, 1.0 - m)) + 0.5 * reg * w @ w
    viol = m < 1 - margin_tol
    marg = np.abs(m - 1) <= margin_tol
    a = np.zeros(n)
    a[viol] = 1.0
    if marg.any():
        target = reg * n * w - (s[viol, None] * x[viol]).sum(axis=0)
        cols = (s[marg, None] * x[marg]).T
        sol, *_ = np.linalg.lstsq(cols, target, rcond=None)
        a[marg] = np.clip(sol, 0.0, 1.0)
    v = (a[:, None] * s[:, None] * x).sum(axis=0) / n
    dual = a.sum() / n - v @ v / (2 * reg)
    gap = max(primal - dual, 0.0)
    return np.sqrt(2 * gap / reg)


def _close(a, b):
    return abs(a - b) <= max(1e-6, 0.01 * abs(b))


@pytest.fixture(scope="module")
def lr_table(spark, small_dir):
    return {(r.feature_set, r.scaled, r.feature): r for r in experiments.logistic_regression(spark, small_dir).collect()}


@pytest.mark.parametrize("feature_set,sql,features", [
    ("flight", datasets.FLIGHT_DATASET_SQL, FLIGHT_FEATURES),
    ("flight_weather", datasets.FLIGHT_WEATHER_DATASET_SQL, FLIGHT_WEATHER_FEATURES),
])
def test_logistic_regression_is_the_maximizer(lr_table, small_dir, feature_set, sql, features):
    x, y = _train_matrix(small_dir, sql, features)
    w = _logistic_newton(x, y)
    for i, name in enumerate(features):
        r = lr_table[(feature_set, False, name)]
        assert r.position == i + 1
        assert _close(r.coefficient, w[i]), (name, r.coefficient, w[i])


def test_logistic_regression_scaled_run(lr_table, small_dir):
    x, y = _train_matrix(small_dir, datasets.FLIGHT_DATASET_SQL, FLIGHT_FEATURES)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    w = _logistic_newton(z, y)
    for i, name in enumerate(FLIGHT_FEATURES):
        assert _close(lr_table[("flight", True, name)].coefficient, w[i])


@pytest.mark.parametrize("feature_set,sql,features,scaled", [
    ("flight", datasets.FLIGHT_DATASET_SQL, FLIGHT_FEATURES, False),
    ("flight_weather", datasets.FLIGHT_WEATHER_DATASET_SQL, FLIGHT_WEATHER_FEATURES, False),
    ("flight", datasets.FLIGHT_DATASET_SQL, FLIGHT_FEATURES, True),
])
def test_linear_svm_is_the_minimizer(svm_table, small_dir, feature_set, sql, features, scaled):
    x, y = _train_matrix(small_dir, sql, features)
    if scaled:
        mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
        x = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    w = np.array([svm_table[(feature_set, scaled, name)] for name in features])
    bound = _svm_distance_bound(x, y, w)
    for name, wj in zip(features, w):
        assert bound <= max(1e-6, 0.01 * (abs(wj) - bound)), (name, wj, bound)


@pytest.fixture(scope="module")
def svm_table(spark, small_dir):
    rows = experiments.linear_svm(spark, small_dir).collect()
    assert len(rows) == 6 + 11 + 6
    return {(r.feature_set, r.scaled, r.feature): r.weight for r in rows}


def test_svm_subgradient_matches_replay(spark, small_dir):
    x, y = _train_matrix(small_dir, datasets.FLIGHT_DATASET_SQL, FLIGHT_FEATURES)
    s = 2 * y - 1
    n = len(y)
    w = np.zeros(x.shape[1])
    taken = 0
    for t in range(1, 101):
        active = s * (x @ w) < 1
        g = -(s[active][:, None] * x[active]).sum(axis=0) / n
        e = 1.0 / math.sqrt(t)
        new = (1 - e) * w - e * g
        diff, norm = np.linalg.norm(new - w), np.linalg.norm(new)
        w, taken = new, t
        if t >= 2 and diff < 0.001 * max(norm, 1.0):
            break
    rows = experiments.svm_sgd_weights(spark, small_dir).orderBy("position").collect()
    assert [r.feature for r in rows] == list(FLIGHT_FEATURES)
    assert all(r.iterations == taken for r in rows)
    for r, expected in zip(rows, w):
        assert r.weight == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_grid_counting_laws(spark, small_dir):
    con = duckdb_connection(small_dir)
    test_sizes = dict(con.execute(
        f"WITH {datasets.DATASETS_SQL_CTE} SELECT 'flight', count(*) FROM flight_dataset WHERE split = 'test' "
        "UNION ALL SELECT 'flight_weather', count(*) FROM flight_weather_dataset WHERE split = 'test'").fetchall())
    late = dict(con.execute(
        f"WITH {datasets.DATASETS_SQL_CTE} SELECT 'flight', count_if(label = 1) FROM flight_dataset "
        "WHERE split = 'test' UNION ALL SELECT 'flight_weather', count_if(label = 1) FROM flight_weather_dataset "
        "WHERE split = 'test'").fetchall())
    rows = experiments.experiment_grid(spark, small_dir).collect()
    assert len(rows) == 11
    assert len({(r.model, r.feature_set, r.scaled) for r in rows}) == 11
    for r in rows:
        assert r.n_test == test_sizes[r.feature_set]
        assert r.tp + r.tn + r.fp + r.fn == r.n_test
        assert r.tp + r.fn == late[r.feature_set]
    lift = experiments.lift_table(spark.createDataFrame(rows)).collect()
    assert {(r.model, r.scaled) for r in lift} == {(m, False) for m in experiments.MODELS_WITH_BOTH_SETS}
    for r in lift:
        assert r.accuracy_gain == pytest.approx(r.accuracy_weather - r.accuracy_flight)


def test_baseline_scoring_agrees_with_metrics(spark, small_dir):
    weights, examples = experiments.fit_baseline(spark, small_dir)
    scored = experiments.score_baseline(weights, examples).collect()
    assert all((r.margin > 0) == (r.prediction == 1.0) for r in scored)
    m = experiments.baseline_delay_metrics(spark, small_dir).collect()[0]
    assert m.n_test == len(scored)
    assert m.tp == sum(1 for r in scored if r.prediction == 1 and r.label == 1)
    assert m.fn == sum(1 for r in scored if r.prediction == 0 and r.label == 1)
    assert m.tp + m.fn == m.delayed_test
    by_airport = experiments.metrics_by_airport(spark, small_dir).collect()
    assert sum(r.tp for r in by_airport) == m.tp and sum(r.n_test for r in by_airport) == m.n_test


def test_threshold_sweep_half_equals_baseline(spark, small_dir):
    sweep = {r.threshold: r for r in experiments.threshold_sweep_metrics(spark, small_dir).collect()}
    assert sorted(sweep) == list(experiments.SWEEP_THRESHOLDS)
    base_row = experiments.baseline_delay_metrics(spark, small_dir).collect()[0]
    half = sweep[0.5]
    assert (half.tp, half.tn, half.fp, half.fn) == (base_row.tp, base_row.tn, base_row.fp, base_row.fn)
    # Raising the threshold never predicts more flights late.
    predicted_late = [sweep[t].tp + sweep[t].fp for t in experiments.SWEEP_THRESHOLDS]
    assert predicted_late == sorted(predicted_late, reverse=True)
    assert all(r.tp + r.tn + r.fp + r.fn == base_row.n_test for r in sweep.values())


def test_full_grid_has_sixteen_runs_sharing_counts(spark, small_dir):
    full = {(r.model, r.feature_set, r.scaled): r for r in experiments.full_experiment_grid(spark, small_dir).collect()}
    assert len(full) == 16
    study = {(r.model, r.feature_set, r.scaled): r for r in experiments.experiment_grid(spark, small_dir).collect()}
    assert set(study) <= set(full)
    for key, r in study.items():
        assert (full[key].n_train, full[key].n_test) == (r.n_train, r.n_test)
    for r in full.values():
        assert r.tp + r.tn + r.fp + r.fn == r.n_test


def test_seeded_tree_repeats(spark, small_dir):
    first = sorted(tuple(r) for r in experiments.decision_tree(spark, small_dir).collect())
    second = sorted(tuple(r) for r in experiments.decision_tree(spark, small_dir).collect())
    assert first == second


def test_separable_examples_are_learned(spark):
    """Made-up examples where late flights are exactly those with hour >= 17."""
    from pyspark.ml.linalg import Vectors

    from aloft.plans.models import make_estimator

    rows = []
    for hour in range(5, 24):
        for month in (1, 4, 7, 10):
            label = 1.0 if hour >= 17 else 0.0
            rows.append((label, Vectors.dense([float(month), float(hour) - 16.5])))
    df = spark.createDataFrame(rows, ["label", "raw_features"])
    for model in ("decision_tree", "logistic_regression"):
        fitted = make_estimator(model, features_col="raw_features").fit(df)
        wrong = fitted.transform(df).where("prediction != label").count()
        assert wrong == 0, model


def test_hinge_pipeline_saves_and_loads(spark, tmp_path):
    """Made-up examples; a saved SVM pipeline reloads with the same weights and predictions."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.linalg import Vectors

    from aloft.plans.models import make_pipeline

    rows = [(1.0 if h >= 17 else 0.0, Vectors.dense([float(m), float(h) - 16.5])) for h in range(5, 24) for m in (1, 7)]
    df = spark.createDataFrame(rows, ["label", "raw_features"])
    model = make_pipeline("linear_svm", scaled=True).fit(df)
    path = str(tmp_path / "svm")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert list(loaded.stages[-1].coefficients) == list(model.stages[-1].coefficients)
    before = [r.prediction for r in model.transform(df).collect()]
    after = [r.prediction for r in loaded.transform(df).collect()]
    assert before == after


def test_earlier_results_stay_readable(spark, small_dir):
    from aloft.plans import tables
    first = tables.flight_dataset_job(spark, small_dir)
    scores = experiments.batch_scoring(spark, small_dir)
    tables.flight_dataset_job(spark, small_dir)
    experiments.logistic_regression(spark, small_dir)
    assert first.count() > 0 and scores.count() > 0


def test_month_metrics_add_up_to_the_baseline(spark, small_dir):
    whole = experiments.baseline_delay_metrics(spark, small_dir).first()
    months = experiments.metrics_by_month(spark, small_dir).collect()
    for column in ("n_test", "tp", "tn", "fp", "fn"):
        assert sum(r[column] for r in months) == whole[column]


def test_forest_that_never_predicts_late_has_null_precision(spark, odd_dir):
    rows = experiments.random_forest(spark, odd_dir).collect()
    assert len(rows) == 2
    for r in rows:
        assert (r.precision is None) == (r.tp + r.fp == 0)


def test_feature_importances(spark, small_dir, lr_table):
    rows = experiments.feature_importance(spark, small_dir).collect()
    assert len(rows) == 6 + 11 + 6 + 6 + 11
    runs = {}
    for r in rows:
        runs.setdefault((r.model, r.feature_set, r.scaled), []).append(r)
        assert r.importance >= 0
        assert r.coefficient == pytest.approx(lr_table[r.feature_set, r.scaled, r.feature].coefficient, rel=1e-6, abs=1e-9)
    assert all(sum(r.importance for r in run) == pytest.approx(1) for run in runs.values())
    x, _ = _train_matrix(small_dir, datasets.FLIGHT_DATASET_SQL, FLIGHT_FEATURES)
    for r in runs["decision_tree", "flight", False]:
        assert r.std_coefficient == pytest.approx(r.coefficient * x[:, r.position - 1].std(ddof=1))
    assert all(r.std_coefficient == r.coefficient for r in runs["decision_tree", "flight", True])


def test_airport_lift_adds_up_to_the_grid(spark, small_dir):
    whole = {r.model: r for r in experiments.weather_lift(spark, small_dir).collect()}
    rows = experiments.weather_lift_by_airport(spark, small_dir).collect()
    assert len({(r.model, r.origin) for r in rows}) == len(rows)
    for model, lift in whole.items():
        own = [r for r in rows if r.model == model]
        assert sum(r.n_test_flight for r in own) == lift.n_test_flight
        assert sum(r.n_test_weather for r in own) == lift.n_test_weather
        right = sum(r.n_test_weather * r.accuracy_weather for r in own if r.n_test_weather)
        assert right / lift.n_test_weather == pytest.approx(lift.accuracy_weather)


def test_subgradient_svm_runs(spark, small_dir):
    runs = {(r.feature_set, r.scaled): r for r in experiments.svm_sgd_metrics(spark, small_dir).collect()}
    assert set(runs) == set(experiments.SGD_RUNS)
    for r in runs.values():
        assert r.tp + r.tn + r.fp + r.fn == r.n_test and len(r.weights) == (6 if r.feature_set == "flight" else 11)
    alone = experiments.svm_sgd_weights(spark, small_dir).orderBy("position").collect()
    assert runs["flight", False].weights == pytest.approx([r.weight for r in alone], rel=1e-9)
    assert runs["flight", False].iterations == alone[0].iterations
