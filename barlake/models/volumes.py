"""Impute missing bar volumes, as an alternative to filling them with 0.

A bar that is more volatile than its symbol's average also tends to have above-average volume. A single log-log linear
regression, shared by all symbols, models this relationship.
"""

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    when,
)

from barlake.functions.values import finite, is_finite, is_missing
from barlake.operators.lookup import LookupTable
from barlake.schemas import SYMBOL_KEY

# Relative price gaps above the cap are treated as data errors; the floor keeps logarithms finite.
GAP_CAP = 0.3
GAP_FLOOR = 0.002

# Regression terms. `range` and `move` are the deviations of a bar's log price gaps from its symbol's means.
FEATURES = ("1", "range", "move", "range * range", "move * move", "range * move")
RIDGE_PENALTY = 1.0


def estimate_volumes(bars: DataFrame, first_test_day: dt.date) -> DataFrame:
    """Return a volume `estimate` for each bar whose `role` is `gap` (missing volume) or `test` (held-out volume).

    Training only uses volumes before `first_test_day`. Unseen symbols fall back to the global means, and bars without
    valid prices fall back to their symbol's means, so every estimate is finite and positive.
    """
    log_exprs = {
        "level": log(finite("volume")),
        "range": _log_relative_gap("high", "low"),
        "move": _log_relative_gap("open", "close"),
    }
    keyed_bars = bars.dropna(subset=["name", "date"])
    has_volume = is_finite("volume") & (col("volume") > 0)
    is_training = has_volume & (col("date") < first_test_day)

    symbol_means = LookupTable(
        keyed_bars.filter(is_training)
        .groupBy("name")
        .agg(
            count("*").alias("bars"),
            *(avg(expr).alias(f"usual_{name}") for name, expr in log_exprs.items()),
        ),
        SYMBOL_KEY,
    )
    global_means = symbol_means.entries.agg(
        *(_bar_weighted_mean(f"usual_{name}").alias(name) for name in log_exprs)
    ).first()
    baselines = {
        name: coalesce(f"usual_{name}", lit(global_means[name] or 0.0))
        for name in log_exprs
    }

    def with_deviations(df: DataFrame) -> DataFrame:
        deviations = {
            name: coalesce(expr - baselines[name], lit(0.0))
            for name, expr in log_exprs.items()
        }
        return symbol_means.join(df, "left").withColumns(deviations)

    weights = _fit_ridge(
        with_deviations(keyed_bars.filter(is_training)), FEATURES, "level"
    )
    log_volume = sum(
        (weight * F.expr(feature) for weight, feature in zip(weights, FEATURES)),
        baselines["level"],
    )
    role = when(is_missing("volume"), "gap").when(has_volume & ~is_training, "test")
    return with_deviations(keyed_bars.filter(role.isNotNull())).select(
        "name", "date", role.alias("role"), "volume", exp(log_volume).alias("estimate")
    )


def _fit_ridge(df: DataFrame, features: Sequence[str], label: str) -> list[float]:
    """Solve the ridge normal equations using a single aggregation. The penalty shrinks the weights when data is scarce."""
    products = (
        f"coalesce(sum({left} * {right}), 0D)"
        for left in features
        for right in (*features, label)
    )
    sums = np.reshape(df.selectExpr(*products).first(), (len(features), -1))
    return np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    ).tolist()


def _log_relative_gap(left_column: str, right_column: str) -> Column:
    """Return the log of the relative gap between two prices, or null unless both are finite and positive."""
    gap = F.abs(log(finite(left_column)) - log(finite(right_column)))
    return log(when(gap > GAP_CAP, GAP_CAP).otherwise(gap) + GAP_FLOOR)


def _bar_weighted_mean(mean_column: str) -> Column:
    return F.sum(col(mean_column) * col("bars")) / F.sum(
        when(isnotnull(mean_column), col("bars"))
    )
