"""The model grid: fit on 2007, score 2008, compare runs and what weather adds.

Both labeled sets are built once, written as a partitioned feature table
(cutting the lineage back to the raw lines) and cached as vectors; every
run reuses them.  Each finished run appends its one-row result to a results
table, so a grid that stops midway keeps the runs it finished.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import FEATURE_SETS, FLIGHT_FEATURES
from aloft.operators import metrics as M
from aloft.operators.blocks import cached_blocks, sum_over
from aloft.operators.vectors import standardized
from aloft.plans import base
from aloft.plans.datasets import array_moments
from aloft.plans.models import (
    ALL_RUNS, DEFAULT_SEED, STUDY_RUNS, Run, as_vectors, cached, final_model, fit, linear_weights, margin_of,
)
from aloft.plans.tables import (
    feature_set_rows, read_feature_table, write_feature_table, write_partitions,
)
from aloft.session import run_id, stable_name, work_path

RESULT_COLUMNS = ("model", "feature_set", "scaled", "n_train", "n_test", "tp", "tn", "fp", "fn",
                  "precision", "recall", "f1", "accuracy")


class PreparedSets:
    """Train and test examples of both feature sets, written once and cached as vectors."""

    def __init__(self, spark: SparkSession, tables_dir: str, feature_sets: tuple[str, ...] = tuple(FEATURE_SETS)):
        self.path = write_feature_table(spark, tables_dir, feature_sets=feature_sets)
        table = read_feature_table(spark, self.path)
        self.splits: dict[str, tuple[DataFrame, DataFrame]] = {}
        self.train_rows: dict[str, int] = {}
        for fs in feature_sets:
            rows = as_vectors(feature_set_rows(table, fs))
            train = cached(rows.where(F.col("split") == "train"))
            test = cached(rows.where(F.col("split") == "test"))
            self.splits[fs] = (train, test)
            self.train_rows[fs] = train.count()

    def train(self, feature_set: str) -> DataFrame:
        return self.splits[feature_set][0]

    def test(self, feature_set: str) -> DataFrame:
        return self.splits[feature_set][1]

    def release(self) -> None:
        for train, test in self.splits.values():
            train.unpersist()
            test.unpersist()


def run_result(run: Run, scored: DataFrame, n_train: int) -> DataFrame:
    """One result row: counts by (prediction, label) and class-1 metrics, in a single aggregation."""
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), *M.confusion_aggs())
    return M.with_metrics(counts).select(
        F.lit(run.model).alias("model"), F.lit(run.feature_set).alias("feature_set"),
        F.lit(run.scaled).alias("scaled"), F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
        "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy")


def run_grid(spark: SparkSession, tables_dir: str, runs: tuple[Run, ...] = STUDY_RUNS,
             results_path: str | None = None, seed: int = DEFAULT_SEED, parallelism: int = 8,
             sets: PreparedSets | None = None, on_fitted=None) -> DataFrame:
    """Fit and evaluate every run; returns the results table.

    Independent runs are fitted concurrently from a small thread pool, the
    way cross-validation fits candidate models: Spark schedules their jobs
    side by side on the cluster.  The results table has one partition per
    finished run; rerunning a run replaces its partition.
    """
    results_path = results_path or work_path(spark, "experiments", stable_name(tables_dir), run_id())
    own_sets = sets is None
    sets = sets or PreparedSets(spark, tables_dir, tuple(sorted({r.feature_set for r in runs})))

    def one(run: Run) -> None:
        model = fit(run, sets.train(run.feature_set), seed)
        scored = model.transform(sets.test(run.feature_set))
        # Each run commits its own partition of the results table, so runs
        # finishing at the same time never share a commit folder.
        result = run_result(run, scored, sets.train_rows[run.feature_set])
        result.coalesce(1).write.mode("overwrite").parquet(f"{results_path}/run={run.name}")
        if on_fitted is not None:
            on_fitted(run, model, scored)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(one, runs))
    finally:
        if own_sets:
            sets.release()
    return spark.read.parquet(results_path).select(*RESULT_COLUMNS)


def experiment_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's eleven runs: confusion counts and class-1 metrics of each on the 2008 test year."""
    return run_grid(spark, tables_dir, STUDY_RUNS)


def full_experiment_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four models on both feature sets, raw and standardized: sixteen runs."""
    return run_grid(spark, tables_dir, ALL_RUNS)


# Models the study runs on both raw feature sets.
MODELS_WITH_BOTH_SETS = ("logistic_regression", "linear_svm", "decision_tree", "random_forest")


def lift_table(results: DataFrame) -> DataFrame:
    """Per (model, scaled) with both feature sets: flight-only versus flight-plus-weather metrics."""
    def side(fs: str, suffix: str) -> DataFrame:
        return results.where(F.col("feature_set") == fs).select(
            "model", "scaled", F.col("n_test").alias(f"n_test_{suffix}"),
            F.col("accuracy").alias(f"accuracy_{suffix}"), F.col("f1").alias(f"f1_{suffix}"),
            F.col("recall").alias(f"recall_{suffix}"))
    joined = side("flight", "flight").join(side("flight_weather", "weather"), ["model", "scaled"])
    return joined.select(
        "model", "scaled", "n_test_flight", "n_test_weather", "accuracy_flight", "accuracy_weather",
        (F.col("accuracy_weather") - F.col("accuracy_flight")).alias("accuracy_gain"),
        "f1_flight", "f1_weather", "recall_flight", "recall_weather")


def weather_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What weather adds to each model: test metrics with and without the weather features."""
    return lift_table(experiment_grid(spark, tables_dir))


# ---------------------------------------------------------------------------
# Single-model jobs.

LINEAR_RUNS = (("flight", False), ("flight_weather", False), ("flight", True))


def _fit_runs(spark: SparkSession, tables_dir: str, model: str, configs, seed: int = DEFAULT_SEED):
    """Fit ``model`` on each (feature_set, scaled) configuration, the fits running concurrently."""
    sets = PreparedSets(spark, tables_dir, tuple(sorted({fs for fs, _ in configs})))
    runs = [Run(model, fs, scaled) for fs, scaled in configs]
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        models = list(pool.map(lambda r: fit(r, sets.train(r.feature_set), seed), runs))
    return sets, list(zip(runs, models))


def _weights_table(spark: SparkSession, fitted, value_name: str) -> DataFrame:
    rows = []
    for run, model in fitted:
        for i, (name, w) in enumerate(zip(FEATURE_SETS[run.feature_set], linear_weights(model))):
            rows.append((run.feature_set, run.scaled, name, i + 1, w))
    schema = f"feature_set string, scaled boolean, feature string, position int, {value_name} double"
    return spark.createDataFrame(rows, schema)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the no-intercept, unpenalized logistic regression per feature set and scaling."""
    sets, fitted = _fit_runs(spark, tables_dir, "logistic_regression", LINEAR_RUNS)
    try:
        return _weights_table(spark, fitted, "coefficient")
    finally:
        sets.release()


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the no-intercept linear SVM (hinge loss, L2 strength 1.0) per feature set and scaling."""
    sets, fitted = _fit_runs(spark, tables_dir, "linear_svm", LINEAR_RUNS)
    try:
        return _weights_table(spark, fitted, "weight")
    finally:
        sets.release()


def _tree_summary(run: Run, model) -> tuple:
    m = final_model(model)
    if hasattr(m, "trees"):
        return (m.getNumTrees, max(t.depth for t in m.trees), m.totalNumNodes)
    return (1, m.depth, m.numNodes)


def _tree_job(spark: SparkSession, tables_dir: str, model: str, configs) -> DataFrame:
    sets, fitted = _fit_runs(spark, tables_dir, model, configs)
    try:
        parts = []
        for run, m in fitted:
            n_trees, depth, nodes = _tree_summary(run, m)
            scored = m.transform(sets.test(run.feature_set))
            parts.append(run_result(run, scored, sets.train_rows[run.feature_set]).select(
                "*", F.lit(n_trees).alias("n_trees"), F.lit(depth).alias("max_depth"),
                F.lit(nodes).alias("n_nodes")))
        # The results are a handful of aggregate rows; materialize them before the cache is released.
        results = reduce(DataFrame.unionByName, parts)
        return spark.createDataFrame(results.collect(), results.schema)
    finally:
        sets.release()


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini decision tree (depth <= 10, 100 bins) per feature set and scaling, scored on 2008."""
    return _tree_job(spark, tables_dir, "decision_tree", LINEAR_RUNS)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-tree Gini random forest (depth 4, 32 bins) per raw feature set, scored on 2008."""
    return _tree_job(spark, tables_dir, "random_forest", (("flight", False), ("flight_weather", False)))


TREE_RUNS = tuple(r for r in STUDY_RUNS if r.model in ("decision_tree", "random_forest"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drives the predictions: each feature's share of a tree model's impurity gain, beside its logistic coefficient.

    ``std_coefficient`` is the coefficient times the feature's spread over
    the run's training rows, so features of different units compare.
    """
    sets = PreparedSets(spark, tables_dir)
    runs = (*(Run("logistic_regression", fs, scaled) for fs, scaled in LINEAR_RUNS), *TREE_RUNS)
    try:
        with ThreadPoolExecutor(max_workers=len(runs)) as pool:
            models = dict(zip(runs, pool.map(lambda r: fit(r, sets.train(r.feature_set)), runs)))
        spread = {(m["feature_set"], m["position"]): m["std"]
                  for fs in FEATURE_SETS for m in array_moments(sets.train(fs)).collect()}
    finally:
        sets.release()
    rows = []
    for run in TREE_RUNS:
        importances = final_model(models[run]).featureImportances.toArray()
        weights = linear_weights(models[Run("logistic_regression", run.feature_set, run.scaled)])
        for i, name in enumerate(FEATURE_SETS[run.feature_set]):
            std = spread.get((run.feature_set, i + 1))
            if run.scaled and std is not None:
                std = float(std > 0)  # standardized features spread by 1, constant ones by 0
            rows.append((run.model, run.feature_set, run.scaled, name, i + 1, float(importances[i]), weights[i],
                         None if std is None else weights[i] * std))
    return spark.createDataFrame(rows, "model string, feature_set string, scaled boolean, feature string, position int, "
                                       "importance double, coefficient double, std_coefficient double")


# ---------------------------------------------------------------------------
# The baseline model: unscaled logistic regression on the six flight features.

def fit_baseline(spark: SparkSession, tables_dir: str) -> tuple[list[float], DataFrame]:
    """Fit the baseline model on 2007: its six coefficients and the written flight-only examples."""
    sets, fitted = _fit_runs(spark, tables_dir, "logistic_regression", (("flight", False),))
    try:
        return linear_weights(fitted[0][1]), feature_set_rows(read_feature_table(spark, sets.path), "flight")
    finally:
        sets.release()


def score_baseline(weights: list[float], examples: DataFrame) -> DataFrame:
    """Every 2008 flight-only test row with the baseline margin w.x and hard prediction.

    The test rows come from the written feature table (its flight/test
    partition), not from another scan of the raw lines.
    """
    test = examples.where(F.col("split") == "test")
    margin = margin_of(weights, [F.col("features")[i] for i in range(len(FLIGHT_FEATURES))])
    return test.select("origin", "flight_date", "label", margin.alias("margin"),
                       (margin > 0).cast("double").alias("prediction"))


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard predictions of the baseline logistic model beside the true labels of 2008."""
    return score_baseline(*fit_baseline(spark, tables_dir))


def baseline_delay_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline logistic regression on flight-only features: 2008 confusion counts and metrics."""
    weights, examples = fit_baseline(spark, tables_dir)
    scored = score_baseline(weights, examples)
    n_train = examples.where(F.col("split") == "train").count()
    counts = scored.agg(F.lit(n_train).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                        F.count_if(F.col("label") == 1.0).alias("delayed_test"), *M.confusion_aggs())
    return M.with_metrics(counts).select(
        "n_train", "n_test", "delayed_test", "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy")


def _metrics_by(spark: SparkSession, tables_dir: str, key) -> DataFrame:
    scored = score_baseline(*fit_baseline(spark, tables_dir))
    counts = scored.groupBy(key).agg(F.count(F.lit(1)).alias("n_test"),
                                     F.count_if(F.col("label") == 1.0).alias("n_late"), *M.confusion_aggs())
    return M.with_metrics(counts)


def metrics_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline model's 2008 results per origin airport."""
    return _metrics_by(spark, tables_dir, F.col("origin"))


def metrics_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline model's 2008 results per calendar month."""
    return _metrics_by(spark, tables_dir, F.month("flight_date").alias("month"))


# Probability thresholds of the threshold sweep.
SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def threshold_sweep_metrics(spark: SparkSession, tables_dir: str,
                            thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Baseline model's 2008 counts and metrics when a flight is called late above each probability threshold.

    Late flights are the minority class, so the 0.5 cut rarely predicts
    late; lower cuts trade precision for recall.  A probability above t is
    a margin above log(t / (1 - t)), so one aggregation counts every
    threshold in a single pass.
    """
    scored = score_baseline(*fit_baseline(spark, tables_dir))
    aggs = []
    for i, t in enumerate(thresholds):
        pred = (F.col("margin") > math.log(t / (1.0 - t))).cast("double")
        aggs += [a.alias(f"{c}_{i}") for c, a in zip(M.COUNT_COLUMNS, M.confusion_aggs(pred))]
    wide = scored.agg(*aggs)
    entries = [F.struct(F.lit(float(t)).alias("threshold"), *[F.col(f"{c}_{i}").alias(c) for c in M.COUNT_COLUMNS])
               for i, t in enumerate(thresholds)]
    counts = wide.select(F.explode(F.array(*entries)).alias("c")).select("c.*")
    return M.with_metrics(counts)


# ---------------------------------------------------------------------------
# The study's own SVM procedure: full-batch subgradient steps.

def _active_sum_function(w: np.ndarray):
    """Block function: sum of s*x over rows inside the margin (s*(w.x) < 1); columns s, x0.."""
    def run(block: np.ndarray) -> np.ndarray:
        sx = block[:, 1:] * block[:, :1]
        return sx[(sx @ w) < 1.0].sum(axis=0)
    return run


def svm_subgradient(train: DataFrame, features: tuple[str, ...], iterations: int = 100, step: float = 1.0,
                    reg: float = 1.0, tol: float = 0.001) -> tuple[list[float], int]:
    """Full-batch subgradient descent on the L2-regularized hinge loss, no intercept.

    Step t: g = -(1/n) * sum of s*x over rows with s*(w.x) < 1, e = step/sqrt(t),
    w <- (1 - e*reg)*w - e*g; stop from step 2 on when the change is below
    ``tol`` times max(|w|, 1).  The weights (one number per feature) live on
    the driver; each step is one pass in which every partition's cached
    block sums its margin violators with NumPy, and only those sums (one
    vector per partition) come back.
    """
    d = len(features)
    rows = train.select((2.0 * F.col("label") - 1.0).alias("s"),
                        *[F.col(c).alias(f"x{i}") for i, c in enumerate(features)])
    blocks = cached_blocks(rows, ["s"] + [f"x{i}" for i in range(d)])
    try:
        n = int(sum_over(blocks, lambda b: np.array([b.shape[0]], dtype=float), 1)[0])
        w = np.zeros(d)
        taken = 0
        if n == 0:
            return [0.0] * d, 0
        for t in range(1, iterations + 1):
            g = -sum_over(blocks, _active_sum_function(w), d) / n
            e = step / math.sqrt(t)
            new = (1.0 - e * reg) * w - e * g
            diff, norm = float(np.linalg.norm(new - w)), float(np.linalg.norm(new))
            w, taken = new, t
            if t >= 2 and diff < tol * max(norm, 1.0):
                break
        return [float(v) for v in w], taken
    finally:
        blocks.unpersist()


def svm_sgd_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's own SVM training on 2007 flight-only rows: final weights and steps taken."""
    train = base.flight_dataset_rows(spark, tables_dir).where(F.col("split") == "train")
    weights, taken = svm_subgradient(train, FLIGHT_FEATURES)
    rows = [(i + 1, name, w, taken) for i, (name, w) in enumerate(zip(FLIGHT_FEATURES, weights))]
    return spark.createDataFrame(rows, "position int, feature string, weight double, iterations int")


# Inputs on which the study trains this SVM: feature set, standardized or not.
SGD_RUNS = (("flight", False), ("flight_weather", False), ("flight", True))


def svm_sgd_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's own SVM training on its three inputs: weights, 2008 counts and metrics of each."""
    written = read_feature_table(spark, write_feature_table(spark, tables_dir))
    parts = []
    for feature_set, scaled in SGD_RUNS:
        rows = feature_set_rows(written, feature_set)
        if scaled:
            rows = standardized_rows(rows, FEATURE_SETS[feature_set])
        names = FEATURE_SETS[feature_set]
        wide = rows.select("split", "label", *[F.col("features")[i].alias(c) for i, c in enumerate(names)])
        train = wide.where(F.col("split") == "train")
        weights, taken = svm_subgradient(train, names)
        margin = margin_of(weights, [F.col(c) for c in names])
        test = wide.where(F.col("split") == "test").select("label", (margin > 0).cast("double").alias("prediction"))
        counts = M.with_metrics(test.agg(F.count(F.lit(1)).alias("n_test"), *M.confusion_aggs()))
        parts.append(counts.select(
            F.lit(feature_set).alias("feature_set"), F.lit(scaled).alias("scaled"), F.lit(taken).alias("iterations"),
            F.array(*map(F.lit, weights)).alias("weights"), F.lit(train.count()).cast("bigint").alias("n_train"),
            "n_test", "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy"))
    return reduce(DataFrame.unionByName, parts)


def standardized_rows(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Feature arrays centered and scaled with the moments of the training rows."""
    train = rows.where(F.col("split") == "train")
    moments = train.agg(*[m for i in range(len(features)) for m in (
        F.avg(F.col("features")[i]).alias(f"m{i}"), F.stddev_samp(F.col("features")[i]).alias(f"s{i}"))]).first()
    scaled = F.array(*[standardized(F.col("features")[i], moments[f"m{i}"], moments[f"s{i}"])
                       for i in range(len(features))])
    return rows.withColumn("features", scaled)


# ---------------------------------------------------------------------------
# Writing predictions and fitted models.

PREDICTION_COLUMNS = ("model", "feature_set", "scaled", "origin", "flight_date", "label", "prediction")


def scored_flights_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         runs: tuple[Run, ...] = STUDY_RUNS) -> DataFrame:
    """Score every test flight with each fitted run (the study's eleven by default); save models and predictions.

    Predictions go to a table partitioned by model (then feature set and
    scaling), each run replacing its own partition; each fitted pipeline is
    saved so scoring can be rerun without refitting.
    """
    out_dir = out_dir or work_path(spark, "scored_flights", stable_name(tables_dir), run_id())
    predictions_path = f"{out_dir}/predictions"

    def keep(run: Run, model, scored: DataFrame) -> None:
        model.write().overwrite().save(f"{out_dir}/models/{run.name}")
        rows = scored.select(F.lit(run.model).alias("model"), F.lit(run.feature_set).alias("feature_set"),
                             F.lit(run.scaled).alias("scaled"), "origin", "flight_date", "label", "prediction")
        write_partitions(rows, predictions_path, ("model", "feature_set", "scaled"))

    run_grid(spark, tables_dir, runs, results_path=f"{out_dir}/results/{run_id()}", on_fitted=keep)
    # Partition values come back as text; restore the flag's type.
    table = spark.read.parquet(predictions_path).withColumn("scaled", F.col("scaled").cast("boolean"))
    return table.select(*PREDICTION_COLUMNS)


def weather_lift_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and origin airport: accuracy and recall on 2008 with and without the weather features.

    The raw runs are fitted and their predictions written once; one
    aggregation then counts both feature sets side by side.
    """
    scored = scored_flights_write(spark, tables_dir, runs=tuple(r for r in STUDY_RUNS if not r.scaled))
    right = (F.col("prediction") == F.col("label")).cast("double")
    aggs = []
    for feature_set, suffix in (("flight", "flight"), ("flight_weather", "weather")):
        in_set = F.col("feature_set") == feature_set
        aggs += [F.count_if(in_set).alias(f"n_test_{suffix}"), F.avg(F.when(in_set, right)).alias(f"accuracy_{suffix}"),
                 F.avg(F.when(in_set & (F.col("label") == 1.0), right)).alias(f"recall_{suffix}")]
    return scored.groupBy("model", "origin").agg(*aggs).select(
        "model", "origin", "n_test_flight", "n_test_weather", "accuracy_flight", "accuracy_weather",
        (F.col("accuracy_weather") - F.col("accuracy_flight")).alias("accuracy_gain"),
        "recall_flight", "recall_weather")
