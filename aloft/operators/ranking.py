"""How well probabilities rank and fit the true labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of the range from 0 to 1 whose scores are ordered apart from each other.
SCORE_BUCKETS = 65_536


def log_loss(probability: Column, label: Column) -> Column:
    """-ln of the probability that is given to the true label."""
    return -F.ln(F.greatest(F.when(label == 1.0, probability).otherwise(1.0 - probability), F.lit(5e-324)))


def area_under_curve(scored: DataFrame, by: tuple[str, ...] = (), score: str = "probability", label: str = "label") -> DataFrame:
    """Share of all pairs of a late and an on-time row in which the late row scores higher, ties counting half.

    One row per group of ``by`` with column ``auc``, null if a class is missing.  Scores lie between 0 and 1.
    No pairs are formed: rows are counted per distinct score, and each late
    row beats the on-time rows below it.  These are summed up within a bucket of
    scores and over the buckets, so no task orders all scores.
    """
    bucket = F.floor(F.col(score) * SCORE_BUCKETS).alias("bucket")
    per_score = scored.groupBy(*by, F.col(score).alias("score"), bucket).agg(
        F.count_if(F.col(label) == 1.0).alias("late"), F.count_if(F.col(label) == 0.0).alias("on_time"))
    within = Window.partitionBy(*by, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    half = F.coalesce(F.sum("on_time").over(within), F.lit(0)) + F.col("on_time") / 2
    per_bucket = per_score.withColumn("won", F.col("late") * half).groupBy(*by, "bucket").agg(
        *[F.sum(c).alias(c) for c in ("late", "on_time", "won")])
    below = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("on_time").over(below), F.lit(0))
    return per_bucket.withColumn("won", F.col("won") + F.col("late") * lower).groupBy(*by).agg(
        F.try_divide(F.sum("won"), F.sum("late").cast("double") * F.sum("on_time")).alias("auc"))
