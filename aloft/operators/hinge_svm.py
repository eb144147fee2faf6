"""Exact linear SVM: L2-regularized hinge loss without intercept.

Minimizes (1/n) * sum max(0, 1 - s*(w.x)) + reg/2 * |w|^2 with s = 2*label - 1.
The hinge is replaced by its smooth version tau*log(1 + exp((1 - s*w.x)/tau))
and Newton's method is run while tau shrinks towards 0; the smooth
minimizers converge to the exact one.

Each Newton step is one pass over the examples, cached once as one NumPy
matrix per partition (``aloft.operators.blocks``): every partition
computes its partial loss, gradient and d x d Hessian at a ladder of step
lengths (so the line search needs no extra pass), and the partials are
summed.  Only those sums, a few thousand numbers, reach the driver.

``HingeSVC`` wraps the solver as a ``pyspark.ml`` estimator so it fits in a
``Pipeline`` and saves and loads with it.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasRawPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.operators.blocks import cached_blocks, sum_over

# Smoothing levels of the continuation, from coarse to (numerically) exact.
SMOOTHING_SCHEDULE = tuple(10.0 ** -k for k in range(1, 12))
# Step lengths tried at once by each pass (a backtracking ladder).
STEP_LADDER = tuple(0.5 ** k for k in range(0, 21))
# Beyond this many smoothing widths from the margin, the smooth hinge equals the hinge in double precision.
SATURATED = 40.0


def _dot(weights, xs: list[Column]) -> Column:
    out = F.lit(0.0)
    for w, x in zip(weights, xs):
        out = out + x * F.lit(float(w))
    return out


def _smooth_loss(z: np.ndarray) -> float:
    """Sum of log(1 + exp(z)); the logarithm is only taken of rows near the margin."""
    size = np.abs(z)
    return np.maximum(z, 0.0).sum() + np.log1p(np.exp(-size[size < SATURATED])).sum()


def _full_function(w: np.ndarray, tau: float, d: int):
    """Block function: loss, gradient and Hessian sums at ``w``.  A block's columns are s, x0 .. x(d-1).

    Only rows near the margin need the smooth function, and they get fewer as ``tau`` shrinks.
    """
    def run(block: np.ndarray) -> np.ndarray:
        s, x = block[:, 0], block[:, 1:]
        sx = x * s[:, None]
        z = (1.0 - sx @ w) / tau
        near, inside = np.abs(z) < SATURATED, z >= SATURATED
        zn, xn = z[near], sx[near]
        p = 0.5 * (1.0 + np.tanh(0.5 * zn))
        q = p * (1.0 - p) / tau
        return np.concatenate([[tau * _smooth_loss(z)], p @ xn + inside.astype(float) @ sx, ((xn * q[:, None]).T @ xn).ravel()])

    return run


def _loss_function(w: np.ndarray, step: np.ndarray, tau: float, ladder: tuple[float, ...]):
    """Block function: loss sums at ``w - t * step`` for every t of the ladder."""
    def run(block: np.ndarray) -> np.ndarray:
        sx = block[:, 1:] * block[:, :1]
        base, direction = sx @ w, sx @ step
        return np.array([tau * _smooth_loss((1.0 - (base - t * direction)) / tau) for t in ladder])

    return run


def _stats(blocks, w: np.ndarray, tau: float, n: int, reg: float, d: int):
    """Weights with their loss, gradient and Hessian."""
    total = sum_over(blocks, _full_function(w, tau, d), 1 + d + d * d)
    return (w, total[0] / n + 0.5 * reg * float(w @ w), -total[1:1 + d] / n + reg * w,
            total[1 + d:].reshape(d, d) / n + reg * np.eye(d))


def fit_hinge_weights(examples: DataFrame, d: int, reg: float = 1.0, x_col: str = "x", label_col: str = "label",
                      schedule: tuple[float, ...] = SMOOTHING_SCHEDULE, max_newton: int = 100) -> np.ndarray:
    """Weights minimizing the regularized hinge loss over ``examples``.

    ``x_col`` is an ARRAY<DOUBLE> of length ``d``; labels are 0/1.
    """
    rows = examples.select((F.col(label_col) * 2.0 - 1.0).alias("s"),
                           *[F.col(x_col)[i].alias(f"x{i}") for i in range(d)])
    blocks = cached_blocks(rows, ["s"] + [f"x{i}" for i in range(d)])
    try:
        n = int(sum_over(blocks, lambda b: np.array([b.shape[0]], dtype=float), 1)[0])
        w = np.zeros(d)
        if n == 0 or d == 0:
            return w
        for level, tau in enumerate(schedule):
            _, f, g, h = _stats(blocks, w, tau, n, reg, d)
            # Intermediate levels only steer towards the next one; the last
            # level is solved to machine precision.
            last = level == len(schedule) - 1
            enough = 1e-22 if last else 1e-4 * tau
            for _ in range(max_newton):
                step = np.linalg.solve(h, g)
                decrease = float(g @ step)
                if decrease <= enough:
                    break
                # The full step nearly always does; only if not are shorter ones compared, by their loss alone.
                chosen = _stats(blocks, w - step, tau, n, reg, d)
                if chosen[1] > f - 1e-4 * decrease:
                    sums = sum_over(blocks, _loss_function(w, step, tau, STEP_LADDER), len(STEP_LADDER))
                    losses = [x / n + 0.5 * reg * float((w - t * step) @ (w - t * step))
                              for x, t in zip(sums, STEP_LADDER)]
                    t = next((t for x, t in zip(losses, STEP_LADDER) if x <= f - 1e-4 * t * decrease), STEP_LADDER[-1])
                    chosen = _stats(blocks, w - t * step, tau, n, reg, d)
                if chosen[1] > f:
                    break
                moved = float(np.max(np.abs(chosen[0] - w)))
                w, f, g, h = chosen
                if moved <= 1e-14 * max(1e-3, float(np.max(np.abs(w)))):
                    break
        return w
    finally:
        blocks.unpersist()


class _HingeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasRawPredictionCol):
    regParam = Param(Params._dummy(), "regParam", "L2 regularization strength", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(regParam=1.0)


class HingeSVC(Estimator, _HingeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear SVM without intercept, fitted to the exact minimizer of the regularized hinge loss."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 rawPredictionCol="rawPrediction", regParam=1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "HingeSVCModel":
        first = dataset.select(F.size(vector_to_array(F.col(self.getFeaturesCol()))).alias("d")).first()
        d = int(first["d"]) if first is not None else 0
        examples = dataset.select(vector_to_array(F.col(self.getFeaturesCol())).alias("x"),
                                  F.col(self.getLabelCol()).cast("double").alias("label"))
        w = fit_hinge_weights(examples, d, reg=self.getOrDefault(self.regParam))
        model = HingeSVCModel(weights=[float(v) for v in w])
        return self._copyValues(model)


class HingeSVCModel(Model, _HingeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Scores w.x; predicts 1.0 when it is above 0."""

    weights = Param(Params._dummy(), "weights", "fitted weights", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, weights=None):
        super().__init__()
        if weights is not None:
            self._set(weights=weights)

    @property
    def coefficients(self):
        from pyspark.ml.linalg import Vectors

        return Vectors.dense(self.getOrDefault(self.weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = vector_to_array(F.col(self.getFeaturesCol()))
        w = self.getOrDefault(self.weights)
        margin = _dot(w, [x[i] for i in range(len(w))])
        return dataset.withColumn(self.getRawPredictionCol(), margin).withColumn(
            self.getPredictionCol(), (margin > 0).cast("double"))
