"""Confusion counts and class-1 metrics of hard 0/1 predictions, as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.functions.text import fixed2

COUNT_COLUMNS = ("tp", "tn", "fp", "fn")
METRIC_COLUMNS = ("precision", "recall", "f1", "accuracy")


def confusion_aggs(prediction: Column | None = None, label: Column | None = None) -> list[Column]:
    """Aggregates counting (prediction, label) pairs (1,1), (0,0), (1,0), (0,1).

    All four are conditional counts, so one pass (with map-side partial
    aggregation) computes them together.
    """
    prediction = F.col("prediction") if prediction is None else prediction
    label = F.col("label") if label is None else label
    return [
        F.count_if((prediction == 1.0) & (label == 1.0)).alias("tp"),
        F.count_if((prediction == 0.0) & (label == 0.0)).alias("tn"),
        F.count_if((prediction == 1.0) & (label == 0.0)).alias("fp"),
        F.count_if((prediction == 0.0) & (label == 1.0)).alias("fn"),
    ]


def confusion_counts(scored: DataFrame, by: tuple[str, ...] = (), prediction: str = "prediction",
                     label: str = "label") -> DataFrame:
    """tp, tn, fp, fn per group (one row of zeros for an empty input without groups)."""
    aggs = confusion_aggs(F.col(prediction), F.col(label))
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def metric_columns(prefix: str = "") -> list[Column]:
    """precision, recall, F1 and accuracy for class 1 from columns tp, tn, fp, fn.

    A ratio whose denominator is 0 is null (``try_divide``), so F1 is null
    whenever tp is 0.
    """
    tp_d, tn_d, fp_d, fn_d = (F.col(prefix + c).cast("double") for c in COUNT_COLUMNS)
    precision = F.try_divide(tp_d, tp_d + fp_d)
    recall = F.try_divide(tp_d, tp_d + fn_d)
    f1 = F.try_divide(2.0 * precision * recall, precision + recall)
    accuracy = F.try_divide(tp_d + tn_d, tp_d + tn_d + fp_d + fn_d)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), accuracy.alias("accuracy")]


def with_metrics(counts: DataFrame) -> DataFrame:
    """Append the four class-1 metrics to a table of confusion counts."""
    return counts.select("*", *metric_columns())


def metrics_report(metrics: DataFrame) -> DataFrame:
    """One row per metric: the fraction, the percentage to 2 decimals, and both as fixed text."""
    stacked = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("fraction"))
        for m in METRIC_COLUMNS])).alias("m")).select("m.*")
    percent = F.round(F.col("fraction") * 100.0, 2)
    return stacked.select(
        "metric", "fraction", percent.alias("percent"), fixed2(percent).alias("percent_text"),
        fixed2(F.col("fraction")).alias("fraction_text"))
