"""Per-symbol estimators that are robust to outliers, as an alternative to deleting moves beyond a fixed limit."""

import datetime as dt
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from barlake.functions.values import is_finite
from barlake.operators.iterate import MAX_ROWS_IN_TASK, solve_per_symbol
from barlake.operators.screens import BIG_MOVE_LIMIT
from barlake.operators.trends import (
    TREND_ORIGIN,
    aggregate_eligible_symbols,
    prepare_trend_points,
)
from barlake.schemas import MOVE_COLUMN

MIN_VALUES = 30

# Losses below this are treated as floating-point noise.
MIN_LOSS = 1e-6

# A fit has converged when an iteration's relative improvement in loss falls below this.
MIN_IMPROVEMENT = 1e-14

# Weights for the outliers' contribution to the Hessian. 1 gives iteratively reweighted least squares, which always
# reduces the loss. Values near 0 give a Newton step, which is exact once the set of outliers is known.
DAMPING_FACTORS = np.array([1.0, 0.3, 0.1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-9])


def compute_sigma_clipped_limits(
    gold: DataFrame,
    sigmas: float = 3.0,
    min_values: int = MIN_VALUES,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Compute per-symbol outlier limits by sigma clipping the finite moves.

    Each iteration permanently drops moves more than `sigmas` sample standard deviations from the mean, until none are
    dropped. The result includes the initial count (`points`), final count (`kept`) and number of clipping `rounds`.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could drop every value"
        )
    moves = gold.filter(isnotnull("name") & is_finite(MOVE_COLUMN)).select(
        "name", MOVE_COLUMN
    )
    dtypes = {
        "points": "long",
        "kept": "long",
        "rounds": "int",
        "lower_limit": "double",
        "upper_limit": "double",
    }
    return (
        solve_per_symbol(moves, _Clipping(sigmas), max_rows_in_task)
        .select(
            "name",
            *(
                col("result")[i].cast(dtype).alias(name)
                for i, (name, dtype) in enumerate(dtypes.items())
            )
        )
        .filter(col("points") >= min_values)
    )


def fit_robust_trends(
    gold: DataFrame,
    cutoff: float = BIG_MOVE_LIMIT,
    origin: dt.date = TREND_ORIGIN,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Fit a trend line per symbol by minimizing Huber `loss`, which penalizes residuals beyond `cutoff` linearly."""
    points = prepare_trend_points(gold, origin)
    slope, intercept, loss = (col("result")[i] for i in range(3))
    return (
        solve_per_symbol(
            points.select("name", "x", MOVE_COLUMN), _HuberFit(cutoff), max_rows_in_task
        )
        .join(aggregate_eligible_symbols(points), "name")
        .select(
            "name",
            "points",
            slope.alias("slope"),
            intercept.alias("intercept"),
            when(loss < MIN_LOSS, 0.0).otherwise(loss).alias("loss"),
        )
    )


class _Clipping(NamedTuple):
    """Sigma clipping state. Values in [`lower`, `upper`] are kept and summed relative to `centre` for precision.

    `counts` holds the initial number of values and the number remaining after each iteration that dropped any.
    """

    sigmas: float
    lower: float = -math.inf
    upper: float = math.inf
    centre: float = 0.0
    counts: tuple[float, ...] = ()
    result: tuple[float, ...] | None = None

    def measure(self, values: np.ndarray) -> np.ndarray:
        deviations = (
            values[(values >= self.lower) & (values <= self.upper)] - self.centre
        )
        return np.array([len(deviations), deviations.sum(), deviations @ deviations])

    def advance(self, sums: np.ndarray) -> "_Clipping":
        count, total, sum_sq = sums.tolist()
        shift = total / count
        mean = self.centre + shift
        if shift * total > sum_sq / 2 and mean != self.centre:
            # `centre` is too far from the mean. Recenter and recompute to avoid cancellation error in the variance.
            return self._replace(centre=mean)
        half_width = self.sigmas * math.sqrt(
            max(sum_sq - shift * total, 0.0) / max(count - 1, 1)
        )
        converged = count in self.counts
        counts = self.counts if converged else (*self.counts, count)
        if converged or not 0 < half_width < math.inf:
            return self._replace(
                result=(
                    counts[0],
                    count,
                    len(counts) - 1.0,
                    mean - half_width,
                    mean + half_width,
                )
            )
        lower = max(self.lower, mean - half_width)
        upper = min(self.upper, mean + half_width)
        return self._replace(lower=lower, upper=upper, centre=mean, counts=counts)


class _HuberFit(NamedTuple):
    """Huber regression state.

    Each iteration evaluates several trial lines, given as (value at `centre`, slope), and continues from the best one.
    """

    cutoff: float
    centre: float | None = None
    trials: np.ndarray = np.zeros((1, 2))
    loss: float = math.inf
    result: tuple[float, ...] | None = None

    def measure(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if self.centre is None:
            return np.array([len(x), x.sum()])
        # For each trial, compute the loss, the negative gradient, and the inlier and outlier Hessian terms.
        powers = np.vander(x - self.centre, 3, increasing=True)
        residuals = y - self.trials @ powers[:, :2].T
        clipped = residuals.clip(-self.cutoff, self.cutoff)
        is_inlier = clipped == residuals
        outlier_weights = (
            ~is_inlier * self.cutoff / np.maximum(np.abs(residuals), self.cutoff)
        )
        losses = np.sum(clipped * (residuals - clipped / 2), axis=1, keepdims=True)
        return np.hstack(
            [
                losses,
                clipped @ powers[:, :2],
                is_inlier @ powers,
                outlier_weights @ powers,
            ]
        ).ravel()

    def advance(self, sums: np.ndarray) -> "_HuberFit":
        if self.centre is None:
            return self._replace(centre=sums[1] / sums[0])
        sums = sums.reshape(len(self.trials), -1)
        best = sums[:, 0].argmin()
        line, (loss, g0, g1), h_inlier, h_outlier = (
            self.trials[best],
            sums[best, :3],
            sums[best, 3:6],
            sums[best, 6:],
        )
        # Get the next trials by Cramer's rule, with one 2x2 system (Hessian h, negative gradient g) per damping factor.
        h00, h01, h11 = (h_inlier + DAMPING_FACTORS[:, None] * h_outlier).T
        determinants = h00 * h11 - h01**2
        solvable = determinants > 0
        if not (self.loss - loss > MIN_IMPROVEMENT * max(loss, 1.0) and solvable.any()):
            centered_intercept, slope = line
            return self._replace(
                result=(slope, centered_intercept - slope * self.centre, loss)
            )
        steps = np.stack([h11 * g0 - h01 * g1, h00 * g1 - h01 * g0], axis=1)
        return self._replace(
            trials=line + steps[solvable] / determinants[solvable, None], loss=loss
        )
