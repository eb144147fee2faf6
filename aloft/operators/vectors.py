"""Feature arrays, training moments and standardization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: tuple[str, ...]) -> Column:
    """The row's features, in order, as ARRAY<DOUBLE>."""
    return F.array(*[F.col(c).cast("double") for c in features])


def fit_moments(train: DataFrame, features: tuple[str, ...]) -> list[tuple[float | None, float | None]]:
    """Training means and sample standard deviations, as (mean, std) per feature.

    The result is one aggregate row of two numbers per feature, the fitted
    parameters of the scaler; it is small by construction.
    """
    row = train.agg(*[x for c in features for x in (F.avg(c), F.stddev_samp(c))]).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(len(features))]


def standardized(x: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or 0.0 when the training std is 0 or unknown."""
    if std is None or std == 0.0 or mean is None:
        return F.lit(0.0)
    return (x - F.lit(mean)) / F.lit(std)


def standardize_columns(rows: DataFrame, features: tuple[str, ...],
                        moments: list[tuple[float | None, float | None]]) -> DataFrame:
    """Replace each feature column by its standardized value."""
    cols = {c: standardized(F.col(c), m, s).alias(c) for c, (m, s) in zip(features, moments)}
    return rows.select(*[cols.get(c, F.col(c)) for c in rows.columns])
