"""Model configurations, fitting and scoring of the delay classifiers.

All four models are ``pyspark.ml`` estimators inside a ``Pipeline``
(optional standard scaler, then the estimator) so that fitting, scoring
and saving are distributed and a fitted pipeline can be reloaded for
scoring without refitting.  Parameters that differ from the library
defaults are set explicitly: linear models have no intercept, logistic
regression has no penalty, the SVM uses L2 strength 1.0 on raw features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.config import FEATURE_SETS
from aloft.operators.hinge_svm import HingeSVC

MODELS = ("logistic_regression", "linear_svm", "decision_tree", "random_forest")
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Run:
    """One model configuration: which model, which feature set, raw or standardized."""

    model: str
    feature_set: str
    scaled: bool

    @property
    def name(self) -> str:
        return f"{self.model}__{self.feature_set}__{'scaled' if self.scaled else 'raw'}"


# The configurations the study trains: three linear/tree models on three
# inputs, the forest on the two raw feature sets.
STUDY_RUNS: tuple[Run, ...] = tuple(
    [Run(m, fs, sc) for m in ("logistic_regression", "linear_svm", "decision_tree")
     for fs, sc in (("flight", False), ("flight_weather", False), ("flight", True))]
    + [Run("random_forest", "flight", False), Run("random_forest", "flight_weather", False)])

# Every model on both feature sets, raw and standardized.
ALL_RUNS: tuple[Run, ...] = tuple(Run(m, fs, sc) for m in MODELS for fs in FEATURE_SETS for sc in (False, True))


def make_estimator(model: str, seed: int = DEFAULT_SEED, features_col: str = "features"):
    """The estimator of ``model`` with the study's settings."""
    if model == "logistic_regression":
        return LogisticRegression(featuresCol=features_col, family="binomial", fitIntercept=False, regParam=0.0,
                                  elasticNetParam=0.0, standardization=True, maxIter=100, tol=1e-6,
                                  threshold=0.5)
    if model == "linear_svm":
        # Exact minimizer of the hinge objective; Spark's LinearSVC (L-BFGS on
        # the non-smooth hinge) stops well short of it on these features.
        return HingeSVC(featuresCol=features_col, regParam=1.0)
    if model == "decision_tree":
        return DecisionTreeClassifier(featuresCol=features_col, impurity="gini", maxDepth=10, maxBins=100,
                                      seed=seed)
    if model == "random_forest":
        return RandomForestClassifier(featuresCol=features_col, numTrees=10, featureSubsetStrategy="auto",
                                      impurity="gini", maxDepth=4, maxBins=32, seed=seed)
    raise ValueError(f"unknown model {model!r}")


def make_pipeline(model: str, scaled: bool, seed: int = DEFAULT_SEED) -> Pipeline:
    """Optional standard scaler (training mean and sample std) followed by the estimator.

    The input column ``raw_features`` is a vector of the set's features in order.
    """
    stages = []
    features_col = "raw_features"
    if scaled:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="scaled_features",
                                     withMean=True, withStd=True))
        features_col = "scaled_features"
    stages.append(make_estimator(model, seed, features_col))
    return Pipeline(stages=stages)


def as_vectors(rows: DataFrame, array_col: str = "features") -> DataFrame:
    """Examples with their feature array as an ML vector column ``raw_features``."""
    return rows.withColumn("raw_features", array_to_vector(F.col(array_col)))


def cached(df: DataFrame) -> DataFrame:
    """Keep training/test examples across the many passes of iterative fitting.

    Memory first, spilling to disk; a lost block is recomputed from the
    written feature table, not from the raw lines.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit(run: Run, train: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit the run's pipeline on its training rows."""
    return make_pipeline(run.model, run.scaled, seed).fit(train)


def final_model(model: PipelineModel):
    """The fitted estimator at the end of a pipeline."""
    return model.stages[-1]


def linear_weights(model: PipelineModel) -> list[float]:
    """Coefficients of a fitted linear model, in the scale of its input features."""
    return [float(v) for v in final_model(model).coefficients.toArray()]


def margin_of(weights: list[float], features) -> Column:
    """w.x over feature columns (names or Column expressions), as a code-generated expression."""
    terms = [(F.col(c) if isinstance(c, str) else c) * F.lit(w) for c, w in zip(features, weights)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


