"""Cross-symbol analytics on the gold table: period rollups, rankings, market breadth, betas and peer correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping_id,
    inline,
    isnotnull,
    lit,
    median,
    row_number,
    struct,
    when,
)

from barlake.functions.dates import month_start, utc_day
from barlake.functions.regression import correlation, fit_line
from barlake.functions.values import finite, is_finite
from barlake.operators.daily import aggregate_daily_moves
from barlake.operators.lookup import LookupTable
from barlake.operators.ordering import clamp_for_median
from barlake.operators.screens import SCREEN_THRESHOLD, select_symbols
from barlake.operators.series import MIN_SHARED_DAYS
from barlake.operators.sketches import RESOLUTION, compute_quantile_points
from barlake.schemas import MOVE_COLUMN
from barlake.workspace import materialize

# Relative tolerance below which differences between means are treated as floating-point error from summation order.
SUMMATION_TOLERANCE = 1e-12


def roll_up_periods(gold: DataFrame) -> DataFrame:
    """Aggregate finite gold metrics at the `symbol_month`, `symbol`, `month` and `all` levels.

    The cube runs on monthly pre-aggregates to avoid expanding the full table once per level.
    """
    agg_funcs = {"max_range": F.max, "volume_sum": F.sum, MOVE_COLUMN: F.sum}
    monthly = (
        gold.dropna(subset=["name", "timestamp"])
        .groupBy("name", month_start(utc_day("timestamp")).alias("month"))
        .agg(
            count("*").alias("gold_rows"),
            *(
                agg_func(finite(name)).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
        )
    )
    level = lit(["symbol_month", "symbol", "month", "all"])[grouping_id()]
    return (
        monthly.cube("name", "month")
        .agg(
            level.alias("level"),
            F.sum("gold_rows").alias("gold_rows"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        )
        .select("level", *monthly.columns)
    )


def rank_movers(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest falls and rises per day, breaking ties by ascending name.

    Spark applies the top-N limit within each partition before shuffling by day.
    """
    rank_window = Window.partitionBy("day", "direction").orderBy(
        F.abs("move").desc(), "name"
    )
    return (
        aggregate_daily_moves(gold)
        .filter(col("move") != 0)
        .withColumn("direction", when(col("move") > 0, "fall").otherwise("rise"))
        .select(
            "day",
            "direction",
            row_number().over(rank_window).alias("place"),
            "name",
            "move",
        )
        .filter(col("place") <= top_n)
    )


def compute_market_breadth(
    gold: DataFrame, threshold: float = SCREEN_THRESHOLD
) -> DataFrame:
    """Compute daily counts of falling, rising, flat and screened symbols, along with the exact median move.

    `advance_line` is the cumulative sum of rises minus falls. Its unpartitioned window has one row per calendar day.
    """
    move = col("move")
    moves = materialize(aggregate_daily_moves(gold).select("day", "move")).withColumn(
        "middling", move
    )
    return (
        clamp_for_median(moves, ["day"], ["middling"])
        .groupBy("day")
        .agg(
            count("*").alias("symbols"),
            count_if(move > 0).alias("fell"),
            count_if(move < 0).alias("rose"),
            count_if(move == 0).alias("flat"),
            count_if(move > threshold).alias("screened"),
            median("middling").alias("median_move"),
        )
        .withColumn(
            "advance_line", F.sum(col("rose") - col("fell")).over(Window.orderBy("day"))
        )
    )


def estimate_move_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of finite moves per month and overall (null month), with at most 0.1 percent rank error."""
    valid = gold.filter(isnotnull("timestamp") & is_finite(MOVE_COLUMN))
    points = compute_quantile_points(
        valid.withColumn("month", month_start(utc_day("timestamp"))),
        ["month"],
        MOVE_COLUMN,
    )
    window = Window.partitionBy("month")
    estimates = (
        struct(
            lit(pct).alias("percentile"),
            F.min(when(col("rank") >= pct, col(MOVE_COLUMN))).alias("move"),
        )
        for pct in percentiles
    )
    return (
        points.withColumn("month", explode(array("month", lit(None))))
        .withColumn(
            "rank",
            F.sum("weight").over(window.orderBy(MOVE_COLUMN))
            / F.sum("weight").over(window)
            * 100,
        )
        .groupBy("month")
        .agg(
            expr(f"sum(weight) div {RESOLUTION}").alias("moves"),
            array(*estimates).alias("estimates"),
        )
        .select("month", "moves", inline("estimates"))
        .select("month", "percentile", "moves", "move")
    )


def compute_market_betas(gold: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the mean daily move of all symbols."""
    moves = aggregate_daily_moves(gold)
    # Safe to broadcast: there is only one row per calendar day.
    market = broadcast(moves.groupBy("day").agg(avg("move").alias("market")))
    market_varies = F.max("market") - F.min("market") > SUMMATION_TOLERANCE * F.max(
        F.abs("market")
    )
    fit = fit_line("move", "market")
    return (
        moves.join(market, "day")
        .groupBy("name")
        .agg(
            count("*").alias("days"),
            when(market_varies, fit.slope).alias("beta"),
            when(market_varies, fit.intercept).alias("alpha"),
            when(market_varies, correlation("move", "market")).alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )


def find_most_correlated_peers(
    gold: DataFrame,
    symbols: Sequence[str] | DataFrame,
    top_n: int = 5,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Return the `top_n` peers of each watchlist symbol, ranked by correlation of daily moves on shared days.

    Cost scales with gold size times watchlist length, so keep the list short. For all pairs, see `correlation`.
    """
    watchlist_moves = LookupTable(
        aggregate_daily_moves(select_symbols(gold, symbols)), ["day"]
    )
    peer_moves = aggregate_daily_moves(gold).withColumnsRenamed(
        {"name": "peer", "move": "peer_move"}
    )
    rank_window = Window.partitionBy("name").orderBy(
        F.round("correlation", 12).desc(), "peer"
    )
    return (
        watchlist_moves.join(peer_moves)
        .filter(col("name") != col("peer"))
        .groupBy("name", "peer")
        .agg(
            count("*").alias("shared_days"),
            correlation("move", "peer_move").alias("correlation"),
        )
        .filter((col("shared_days") >= min_days) & isnotnull("correlation"))
        .select(
            "name",
            row_number().over(rank_window).alias("place"),
            "peer",
            "shared_days",
            "correlation",
        )
        .filter(col("place") <= top_n)
    )
