"""Tests of the delay models beyond one grid: retraining, tuning, calibration, and what weather adds on equal flights."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.config import FLIGHT_FEATURES, FLIGHT_WEATHER_FEATURES, TEST_YEAR, TRAIN_YEAR, WEATHER_FEATURES
from aloft.functions.labels import delay_label
from aloft.operators import metrics as M
from aloft.operators.ranking import area_under_curve, log_loss
from aloft.operators.vectors import feature_array
from aloft.plans import base
from aloft.plans.delay_drivers import INBOUND_COLUMNS, RECENT_COLUMNS, driver_rows
from aloft.plans.experiments import PreparedSets, fit_baseline, score_baseline
from aloft.plans.models import MODELS, Run, as_vectors, cached, fit, linear_weights, make_estimator, margin_of
from aloft.session import run_id, stable_name, work_path
from aloft.streaming.current_weather import current_rows


def _written(rows: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Write rows to a new folder of this run, so that many fits read them instead of the raw lines."""
    path = work_path(rows.sparkSession, "model_tests", stable_name(tables_dir), name, run_id())
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


# ---------------------------------------------------------------------------
# Retraining month by month.

def monthly_retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline model retrained before each month of 2008 on the flights delivered by then, against the one of 2007.

    A month without any delivered flights before it has no model, and null where its model is asked.
    """
    rows = base.flight_feature_rows(spark, tables_dir, keep=("loaded_at",)).where(F.col("year") <= TEST_YEAR).select(
        "flight_date", "loaded_at", delay_label(F.col("dep_delay")).alias("label"),
        feature_array(FLIGHT_FEATURES).alias("features"))
    examples = cached(as_vectors(_written(rows, tables_dir, "backtest")))
    starts = [dt.date(TEST_YEAR, month, 1) for month in range(1, 13)]

    def known(start: dt.date) -> DataFrame:
        midnight = F.lit(start).cast("timestamp_ntz")
        return examples.where((F.col("flight_date") < F.lit(start)) & (F.col("loaded_at") < midnight))

    def weights(train: DataFrame) -> list[float] | None:
        return None if train.isEmpty() else linear_weights(fit(Run("logistic_regression", "flight", False), train))

    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            static = pool.submit(weights, examples.where(F.year("flight_date") == TRAIN_YEAR))
            monthly = list(pool.map(lambda start: weights(known(start)), starts))
        sizes = examples.agg(*[F.count_if((F.col("flight_date") < F.lit(s)) & (
            F.col("loaded_at") < F.lit(s).cast("timestamp_ntz"))).alias(str(s.month)) for s in starts]).first()
        month = F.month("flight_date")
        features = [F.col("features")[i] for i in range(len(FLIGHT_FEATURES))]

        def margin(of_month: list[list[float] | None]) -> Column:
            return F.coalesce(F.lit(None).cast("double"), *[
                F.when(month == s.month, margin_of(w, features)) for s, w in zip(starts, of_month) if w is not None])

        test = examples.where(F.year("flight_date") == TEST_YEAR).select(
            month.alias("month"), "label", margin(monthly).alias("margin"), margin([static.result()] * 12).alias("static"))
        test = test.withColumn("prediction", (F.col("margin") > 0).cast("double"))
        n_train = F.element_at(F.array(*[F.lit(sizes[str(s.month)]) for s in starts]), F.col("month"))
        result = test.groupBy("month").agg(
            F.count("*").alias("n_test"), F.count_if(F.col("label") == 1.0).alias("n_late"), *M.confusion_aggs(),
            F.avg(log_loss(_sigmoid(F.col("margin")), F.col("label"))).alias("log_loss"),
            F.avg(log_loss(_sigmoid(F.col("static")), F.col("label"))).alias("static_log_loss")).select(
            "month", n_train.cast("bigint").alias("n_train"), "n_test", "n_late", *M.COUNT_COLUMNS, "log_loss", "static_log_loss")
        return spark.createDataFrame(result.collect(), result.schema)  # twelve rows, before the cache is released
    finally:
        examples.unpersist()


# ---------------------------------------------------------------------------
# Size and depth of the forest.

FOREST_CANDIDATES = ((10, 4), (10, 10), (50, 4), (50, 10))
STUDY_FOREST = (10, 4)
VALIDATION_START = dt.date(TRAIN_YEAR, 10, 1)


def _forest(trees: int, depth: int, train: DataFrame) -> RandomForestClassificationModel:
    return make_estimator("random_forest", features_col="raw_features").setNumTrees(trees).setMaxDepth(depth).fit(train)


def _auc(model: RandomForestClassificationModel, rows: DataFrame) -> float | None:
    scored = model.transform(rows).select("label", vector_to_array("probability")[1].alias("probability"))
    found = area_under_curve(scored).first()
    return found.auc if found else None


def forest_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forests of several sizes judged on the last months of 2007; the best one and the study's own then on 2008."""
    sets = PreparedSets(spark, tables_dir, ("flight_weather",))
    try:
        train, test = sets.train("flight_weather"), sets.test("flight_weather")
        early = train.where(F.col("flight_date") < F.lit(VALIDATION_START))
        late = train.where(F.col("flight_date") >= F.lit(VALIDATION_START))
        n_fit, n_validation, n_test = early.count(), late.count(), test.count()
        with ThreadPoolExecutor(max_workers=len(FOREST_CANDIDATES)) as pool:
            validation = dict(zip(FOREST_CANDIDATES, pool.map(lambda c: _auc(_forest(*c, early), late), FOREST_CANDIDATES)))
            chosen = min(FOREST_CANDIDATES, key=lambda c: (validation[c] is None, -(validation[c] or 0.0), c))
            finalists = sorted({chosen, STUDY_FOREST})
            tested = dict(zip(finalists, pool.map(lambda c: _auc(_forest(*c, train), test), finalists)))
    finally:
        sets.release()
    rows = [(*c, n_fit, n_validation, n_test, validation[c], c == chosen, tested.get(c)) for c in FOREST_CANDIDATES]
    return spark.createDataFrame(rows, "trees int, depth int, n_fit bigint, n_validation bigint, n_test bigint, "
                                       "validation_auc double, chosen boolean, test_auc double")


# ---------------------------------------------------------------------------
# What predicts late departures best.

DRIVER_SETS = {
    "flight": FLIGHT_FEATURES,
    "weather": (*FLIGHT_FEATURES, *WEATHER_FEATURES),
    "inbound": (*FLIGHT_FEATURES, *INBOUND_COLUMNS),
    "recent": (*FLIGHT_FEATURES, *RECENT_COLUMNS),
    "all": (*FLIGHT_FEATURES, *WEATHER_FEATURES, *INBOUND_COLUMNS, *RECENT_COLUMNS),
}


def delay_driver_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and log loss of two models on 2008 when weather, the inbound aircraft or recent delays are added to the features.

    All fits see the same rows; what is not known of a flight counts as 0.
    """
    columns = DRIVER_SETS["all"]
    rows = driver_rows(spark, tables_dir).select("split", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    written = _written(rows, tables_dir, "drivers")
    train, test = (cached(written.where(F.col("split") == split)) for split in ("train", "test"))
    n_train = train.count()
    counts = test.agg(F.count("*"), F.count_if(F.col("label") == 1.0)).first()

    def judge(run: tuple[str, str]) -> tuple:
        model, feature_set = run
        vector = array_to_vector(feature_array(DRIVER_SETS[feature_set])).alias("raw_features")
        fitted = fit(Run(model, feature_set, False), train.select("label", vector))
        scored = fitted.transform(test.select("label", vector)).select(
            "label", vector_to_array("probability")[1].alias("probability"))
        loss = scored.agg(F.avg(log_loss(F.col("probability"), F.col("label"))).alias("loss")).first().loss
        auc = area_under_curve(scored).first()
        return (model, feature_set, n_train, *counts, auc.auc if auc else None, loss)

    try:
        with ThreadPoolExecutor(max_workers=5) as pool:
            results = list(pool.map(judge, [(m, s) for m in ("logistic_regression", "random_forest") for s in DRIVER_SETS]))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(results, "model string, feature_set string, n_train bigint, n_test bigint, n_late bigint, "
                                          "auc double, log_loss double")


# ---------------------------------------------------------------------------
# Calibrated probabilities.

def fit_calibration(train: DataFrame):
    """Isotonic regression of ``label`` on ``p``, with one late row at the least and one on-time row at the greatest ``p``.

    The two made-up rows keep calibrated probabilities off 0 and 1.  Rows of equal ``p`` are added up first.
    """
    ends = train.agg(F.min("p").alias("low"), F.max("p").alias("high")).select(F.explode(F.array(
        F.struct(F.col("low").alias("p"), F.lit(1.0).alias("label")),
        F.struct(F.col("high").alias("p"), F.lit(0.0).alias("label")))).alias("e")).select("e.*")
    per_score = train.select("p", "label").unionByName(ends).groupBy("p").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="p", labelCol="label", weightCol="weight", predictionCol="calibrated_p").fit(per_score)


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the baseline model's late probabilities fit, as they are and calibrated on 2007.

    Every test row is written with both probabilities.
    """
    weights, examples = fit_baseline(spark, tables_dir)
    p = _sigmoid(margin_of(weights, [F.col("features")[i] for i in range(len(FLIGHT_FEATURES))]))
    scored = examples.select("split", "origin", "flight_date", "label", p.alias("p"))
    calibrated = fit_calibration(scored.where("split = 'train'")).transform(scored)
    written = _written(calibrated, tables_dir, "calibrated")
    both = written.select("split", "label", F.explode(F.array(
        F.struct(F.lit(False).alias("calibrated"), F.col("p").alias("probability")),
        F.struct(F.lit(True).alias("calibrated"), F.col("calibrated_p").alias("probability")))).alias("s")).select("split", "label", "s.*")
    return both.groupBy("split", "calibrated").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1.0).alias("n_late"),
        F.avg("probability").alias("mean_probability"), F.avg((F.col("label") - F.col("probability")) ** 2).alias("brier"),
        F.avg(log_loss(F.col("probability"), F.col("label"))).alias("log_loss"))


# ---------------------------------------------------------------------------
# Models with and without weather on exactly the same flights.

def paired_weather_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: on how many flights of 2008 only the fit with weather, or only the one without, is right.

    ``chi_square`` is McNemar's statistic of these two counts.  Both fits see
    the current line of each flight that has weather, once.
    """
    rows = current_rows(base.flight_lines(spark, tables_dir), base.weather_lines(spark, tables_dir))
    rows = rows.where(F.col("awnd").isNotNull() & F.year("flight_date").isin(TRAIN_YEAR, TEST_YEAR)).select(
        F.year("flight_date").alias("year"), "label", feature_array(FLIGHT_WEATHER_FEATURES).alias("features"))
    written = _written(rows, tables_dir, "paired")
    inputs = written.select("year", "label", array_to_vector("features").alias("weather_features"),
                            array_to_vector(F.slice("features", 1, len(FLIGHT_FEATURES))).alias("flight_features"))
    train, test = (cached(inputs.where(F.col("year") == year)) for year in (TRAIN_YEAR, TEST_YEAR))
    n_train = train.count()

    def compare(model: str) -> DataFrame:
        scored = test
        for name in ("flight", "weather"):
            with_input = {"raw_features": F.col(f"{name}_features")}
            fitted = fit(Run(model, name, False), train.withColumns(with_input))
            right = (F.col("prediction") == F.col("label")).alias(f"{name}_right")
            scored = fitted.transform(scored.withColumns(with_input)).select(
                "label", "weather_features", *[c for c in scored.columns if c.endswith("_right")], right)
        flight, weather = F.col("flight_right"), F.col("weather_right")
        counts = scored.agg(
            F.count("*").alias("n_test"), F.count_if(F.col("label") == 1.0).alias("n_late"),
            F.count_if(flight & weather).alias("both_right"), F.count_if(flight & ~weather).alias("only_flight_right"),
            F.count_if(~flight & weather).alias("only_weather_right"), F.count_if(~flight & ~weather).alias("both_wrong"))
        return spark.createDataFrame(counts.collect(), counts.schema).withColumn("model", F.lit(model))

    try:
        with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
            counts = reduce(DataFrame.unionByName, pool.map(compare, MODELS))
    finally:
        train.unpersist()
        test.unpersist()
    gain = (F.col("only_weather_right") - F.col("only_flight_right")).cast("double")
    return counts.select(
        "model", F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_late", "both_right", "only_flight_right",
        "only_weather_right", "both_wrong", F.try_divide(gain, F.col("n_test").cast("double")).alias("accuracy_gain"),
        F.try_divide(gain * gain, (F.col("only_weather_right") + F.col("only_flight_right")).cast("double")).alias("chi_square"))
