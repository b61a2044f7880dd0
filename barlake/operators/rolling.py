"""Rolling window metrics over each symbol's daily history.

Rows are first aggregated to one per symbol and day, so window partition size is bounded by the number of calendar days
regardless of input skew.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    regr_slope,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from barlake.functions.dates import month_start, utc_day
from barlake.functions.values import is_finite, has_multiple_values
from barlake.operators.daily import aggregate_daily_moves
from barlake.operators.screens import SCREEN_THRESHOLD, THRESHOLD_AFTER_DELETE

WINDOW_DAYS = 20

# An outcome must be more than this far below zero to count as a price rise rather than floating-point noise.
MIN_REBOUND = 1e-6


def compute_rolling_trends(gold: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute the mean, sample standard deviation and slope per calendar day of each symbol's last `days` daily moves."""
    window = _symbol_window_by_day().rowsBetween(1 - days, 0)
    is_constant = F.max("move").over(window) == F.min("move").over(window)
    metrics = {
        "volatility": stddev_samp("move"),
        "slope": regr_slope("move", unix_date("day")),
    }
    return (
        aggregate_daily_moves(gold, by_symbol=True)
        .select(
            "*",
            row_number().over(_symbol_window_by_day()).alias("days_so_far"),
            avg("move").over(window).alias("mean_move"),
            *(
                when(is_constant, 0.0).otherwise(metric.over(window)).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .filter(col("days_so_far") >= days)
        .drop("days_so_far")
    )


def find_volume_spikes(
    gold: DataFrame, factor: float = 3.0, days: int = WINDOW_DAYS
) -> DataFrame:
    """Find symbol-days whose volume exceeds `factor` times the median of the symbol's previous `days` days.

    Zero volume is treated as missing and ignored.
    """
    has_volume = is_finite("volume_sum") & (col("volume_sum") > 0)
    prior_volumes = col("earlier")
    median = (get(prior_volumes, (days - 1) // 2) + get(prior_volumes, days // 2)) / 2
    return (
        gold.filter(isnotnull("name") & isnotnull("timestamp") & has_volume)
        .groupBy("name", utc_day("timestamp").alias("day"))
        .agg(F.sum("volume_sum").alias("volume"))
        .withColumn(
            "earlier",
            sort_array(
                collect_list("volume").over(
                    _symbol_window_by_day().rowsBetween(-days, -1)
                )
            ),
        )
        .filter((size(prior_volumes) == days) & (col("volume") > factor * median))
        .select(
            "name",
            "day",
            "volume",
            median.alias("usual_volume"),
            (col("volume") / median).alias("ratio"),
        )
    )


def backtest_screens(
    gold: DataFrame,
    thresholds: Sequence[float] = (THRESHOLD_AFTER_DELETE, SCREEN_THRESHOLD),
    horizons: Sequence[int] = (1, 5),
) -> DataFrame:
    """Summarize the outcomes of screen signals by month, threshold and horizon.

    A signal is a symbol-day that passes the screen. Its outcome is the sum of the symbol's next `horizon` moves, and
    counts as a rebound if it is a net price rise.
    """
    outcomes = (
        struct(
            lit(horizon).alias("horizon"),
            when(
                lead("move", horizon).over(_symbol_window_by_day()).isNotNull(),
                F.sum("move").over(_symbol_window_by_day().rowsBetween(1, horizon)),
            ).alias("outcome"),
        )
        for horizon in horizons
    )
    return (
        aggregate_daily_moves(gold)
        .select("day", "move", array(*outcomes).alias("outcomes"))
        .withColumn(
            "threshold",
            explode(array(*(lit(Decimal(str(threshold))) for threshold in thresholds))),
        )
        .filter(col("move") > col("threshold").cast("double"))
        .select(month_start("day").alias("month"), "threshold", inline("outcomes"))
        .filter(isnotnull("outcome"))
        .groupBy("month", "threshold", "horizon")
        .agg(
            count("*").alias("signals"),
            avg("outcome").alias("mean_outcome"),
            count_if(col("outcome") < -MIN_REBOUND).alias("rebounds"),
        )
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute the maximum percentage drawdown of each symbol's mean daily close, with its peak and trough dates.

    Ties between peaks or between drawdowns are broken by the earliest day.
    """
    has_price = is_finite("close") & (col("close") > 0)
    tiebreaker = -unix_date("day")
    drawdown = (col("peak.price") - col("price")) / col("peak.price") * 100
    drawdown_struct = struct(
        drawdown.alias("drawdown"), tiebreaker.alias("earliness"), "day", "peak"
    )
    return (
        bars.filter(isnotnull("name") & isnotnull("date") & has_price)
        .groupBy("name", col("date").alias("day"))
        .agg(
            when(has_multiple_values("close"), avg("close"))
            .otherwise(F.min("close"))
            .alias("price")
        )
        .withColumn(
            "peak",
            F.max(struct("price", tiebreaker.alias("earliness"), "day")).over(
                _symbol_window_by_day()
            ),
        )
        .groupBy("name")
        .agg(F.max(drawdown_struct).alias("worst"))
        .select(
            "name",
            col("worst.drawdown").alias("max_drawdown"),
            col("worst.peak.day").alias("peak_date"),
            col("worst.day").alias("trough_date"),
        )
    )


def _symbol_window_by_day() -> WindowSpec:
    return Window.partitionBy("name").orderBy("day")
