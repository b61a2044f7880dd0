"""Incremental summaries whose results do not depend on batch order or batch boundaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    max_by,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from barlake.functions.dates import utc_day
from barlake.functions.values import finite
from barlake.operators.daily import aggregate_days, select_valid_moves
from barlake.operators.lookup import LookupTable
from barlake.operators.screens import SCREEN_THRESHOLD, passes_screen, screen
from barlake.operators.versions import change_weight
from barlake.schemas import (
    GOLD_SCHEMA,
    MOVE_COLUMN,
    SILVER_SCHEMA,
    SYMBOL_KEY,
    SYMBOL_DAY_KEY,
    struct,
    merge_schemas,
)

EPISODE_GAP_DAYS = 3
STALE_AFTER_DAYS = 7

DAILY_TOTALS_SCHEMA = merge_schemas(GOLD_SCHEMA, struct(bars=LongType()))
SYMBOL_TOTALS_SCHEMA = struct(
    name=StringType(),
    table_rows=LongType(),
    screen_rows=LongType(),
    volume_total=DoubleType(),
)
LATEST_BARS_SCHEMA = struct(
    name=StringType(), last_date=DateType(), bars_on_last_date=LongType()
)
EPISODES_SCHEMA = struct(
    name=StringType(),
    first_day=DateType(),
    last_day=DateType(),
    hits=LongType(),
    total_move=DoubleType(),
    worst_move=DoubleType(),
)


@dataclass(frozen=True)
class IncrementalSummary:
    """A two-phase aggregation: `summarize` aggregates one batch, and `combine` merges a union of partial results.

    Rows with different `keys` are independent, so only the keys present in a new batch need to be combined.
    """

    input_columns: Sequence[str]
    schema: StructType
    keys: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def build_daily_totals_summary() -> IncrementalSummary:
    """Summarize silver bars into gold metrics and a `bars` count per symbol-day, including open days and late bars."""

    def summarize(bars: DataFrame) -> DataFrame:
        return aggregate_days(bars.filter(isnotnull("date")), count("*").alias("bars"))

    def combine(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("volume_sum", MOVE_COLUMN, "bars"))
        return totals.groupBy(*SYMBOL_DAY_KEY).agg(
            F.max("max_range").alias("max_range"), *sums
        )

    return IncrementalSummary(
        SILVER_SCHEMA.names, DAILY_TOTALS_SCHEMA, SYMBOL_DAY_KEY, summarize, combine
    )


def build_symbol_totals_summary(
    threshold: float = SCREEN_THRESHOLD,
) -> IncrementalSummary:
    """Summarize gold changes into each symbol's row count, screen hits and finite volume, net of removes.

    Symbols with a zero or negative row count are retained, because their adds may arrive in a later batch.
    """

    def summarize(changes: DataFrame) -> DataFrame:
        weight = change_weight().cast("long")
        return combine(
            changes.select(
                "name",
                weight.alias("table_rows"),
                when(passes_screen(threshold), weight)
                .otherwise(0)
                .alias("screen_rows"),
                coalesce(weight * finite("volume_sum"), lit(0.0)).alias("volume_total"),
            )
        )

    def combine(totals: DataFrame) -> DataFrame:
        return totals.groupBy("name").agg(
            *(F.sum(name).alias(name) for name in totals.drop("name").columns)
        )

    return IncrementalSummary(
        ["change_type", "name", "volume_sum", MOVE_COLUMN],
        SYMBOL_TOTALS_SCHEMA,
        SYMBOL_KEY,
        summarize,
        combine,
    )


def build_latest_bars_summary() -> IncrementalSummary:
    """Summarize bars into each symbol's `last_date` and `bars_on_last_date`."""

    def summarize(bars: DataFrame) -> DataFrame:
        valid_bars = bars.dropna(subset=["name", "date"])
        latest_dates = LookupTable(
            valid_bars.groupBy("name").agg(F.max("date").alias("date")),
            ["name", "date"],
        )
        return (
            latest_dates.join(valid_bars)
            .groupBy("name", "date")
            .count()
            .toDF(*LATEST_BARS_SCHEMA.names)
        )

    def combine(daily_counts: DataFrame) -> DataFrame:
        return (
            daily_counts.groupBy("name", "last_date")
            .agg(F.sum("bars_on_last_date").alias("bars"))
            .groupBy("name")
            .agg(
                F.max("last_date").alias("last_date"),
                max_by("bars", "last_date").alias("bars_on_last_date"),
            )
        )

    return IncrementalSummary(
        ["name", "date"], LATEST_BARS_SCHEMA, SYMBOL_KEY, summarize, combine
    )


def flag_stale_symbols(
    latest_bars: DataFrame, max_lag_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Add each symbol's calendar-day lag behind the market and a staleness flag to the latest-bars summary."""
    latest_market_day = latest_bars.agg(F.max(unix_date("last_date"))).first()[0]
    days_behind = lit(latest_market_day).cast("int") - unix_date("last_date")
    return latest_bars.withColumns(
        {"days_behind": days_behind, "silent": days_behind > max_lag_days}
    )


def build_fall_episodes_summary(
    threshold: float = SCREEN_THRESHOLD, gap_days: int = EPISODE_GAP_DAYS
) -> IncrementalSummary:
    """Sessionize each symbol's finite screen hits in gold into episodes, with at most `gap_days` between hits.

    An out-of-order hit can extend an episode or merge two episodes.
    """

    def summarize(gold: DataFrame) -> DataFrame:
        day = utc_day("timestamp")
        hits_by_day = screen(select_valid_moves(gold), threshold).groupBy(
            "name", day.alias("first_day"), day.alias("last_day")
        )
        return combine(
            hits_by_day.agg(
                count("*").alias("hits"),
                F.sum(MOVE_COLUMN).alias("total_move"),
                F.max(MOVE_COLUMN).alias("worst_move"),
            )
        )

    def combine(episodes: DataFrame) -> DataFrame:
        window = Window.partitionBy("name").orderBy("first_day")
        max_previous_end = F.max("last_day").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            episodes.withColumn(
                "starts_anew", datediff("first_day", max_previous_end) > gap_days
            )
            .withColumn("episode", count_if("starts_anew").over(window))
            .groupBy("name", "episode")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                F.sum("hits").alias("hits"),
                F.sum("total_move").alias("total_move"),
                F.max("worst_move").alias("worst_move"),
            )
            .drop("episode")
        )

    return IncrementalSummary(
        [*SYMBOL_DAY_KEY, MOVE_COLUMN], EPISODES_SCHEMA, SYMBOL_KEY, summarize, combine
    )
