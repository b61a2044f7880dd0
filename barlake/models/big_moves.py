"""Forecast big price moves. Because of volatility clustering, the size of recent moves helps predict the next one."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    nullif,
)

from barlake.operators.daily import aggregate_daily_moves
from barlake.operators.screens import BIG_MOVE_LIMIT, is_big_move
from barlake.workspace import materialize_with_metrics

# Features are based on the mean absolute move over about a week, a month and the symbol's full history.
LOOKBACKS = {"week": -5, "month": -20, "ever": Window.unboundedPreceding}
MIN_HISTORY_DAYS = 20

# Multiples of the big-move threshold. Sizes above the cap are treated as data errors; the floor keeps logarithms finite.
SIZE_CAP = 5.0
SIZE_FLOOR = 0.05


def forecast_big_moves(
    gold: DataFrame, first_forecast_day: dt.date, threshold: float = BIG_MOVE_LIMIT
) -> DataFrame:
    """Return the actual `big_move` label and predicted `probability` for each symbol-day from `first_forecast_day` on.

    A logistic regression is trained on earlier days. Features only use data through the symbol's previous day, which
    avoids look-ahead bias. Without training data, the forecast falls back to the symbol's historical big-move rate.
    """
    symbol_window = Window.partitionBy("name").orderBy("day")
    history_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    move_size = least(F.abs("move") / threshold, lit(SIZE_CAP))
    big_move = is_big_move(threshold, "move")
    history_days = count("*").over(history_window)
    examples = aggregate_daily_moves(gold).select(
        "name",
        "day",
        big_move.alias("big_move"),
        history_days.alias("earlier_days"),
        (count_if(big_move).over(history_window) / nullif(history_days, lit(0))).alias(
            "own_rate"
        ),
        *(
            log(
                avg(move_size).over(symbol_window.rowsBetween(start, -1)) + SIZE_FLOOR
            ).alias(name)
            for name, start in LOOKBACKS.items()
        ),
    )
    is_training = col("day") < first_forecast_day
    examples, metrics = materialize_with_metrics(
        examples.filter(col("earlier_days") >= MIN_HISTORY_DAYS),
        training=count_if(is_training),
    )

    probability = col("own_rate")
    if metrics["training"]:
        training = examples.filter(is_training).select(
            array_to_vector(array(*LOOKBACKS)).alias("features"),
            col("big_move").cast("double").alias("label"),
        )
        model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
            training
        )
        terms = (
            weight * col(name)
            for name, weight in zip(LOOKBACKS, model.coefficients.toArray().tolist())
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return examples.filter(~is_training).select(
        "name", "day", "big_move", probability.alias("probability")
    )
