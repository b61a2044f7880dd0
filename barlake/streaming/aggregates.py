"""Watermarked aggregations of streaming silver bars. Each group is emitted once when final, then evicted from state.

Event times fall on midnight, so with the default delay a day is finalized as soon as any symbol has a later date. Bars
for a finalized day that arrive in a later batch are dropped. Bars with a null date could never be finalized and are
filtered out up front.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, date_sub, isnotnull

from barlake.functions.dates import utc_midnight, utc_day
from barlake.operators.daily import gold_metrics
from barlake.schemas import GOLD_SCHEMA

WATERMARK_DELAY = "1 minute"

# Spark's watermark starts at 1970 and would drop older history as late data. Event time is therefore shifted forward by
# 2,000 years, a whole number of weeks and of leap cycles: progress reports show 2025-03-17 as 4025-03-17.
EVENT_TIME_OFFSET_DAYS = 730_485

# Windows are aligned to 1970-01-01, a Thursday.
WEEK_START_OFFSET = "4 days"


def aggregate_daily_windows(bars: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Aggregate bars into one gold row per symbol and day."""
    daily_df = _add_watermark(bars, delay).groupBy("name", "clock").agg(*gold_metrics())
    return daily_df.withColumn(
        "timestamp", utc_midnight(_event_time_to_date("clock"))
    ).select(GOLD_SCHEMA.names)


def aggregate_trailing_weeks(
    bars: DataFrame, weeks: int = 4, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute each symbol's bar count and gold metrics over sliding windows of whole weeks, starting every Monday.

    Non-finite terms are skipped so that one bad bar does not corrupt several windows.
    """
    window = F.window("clock", f"{weeks} weeks", "1 week", WEEK_START_OFFSET)
    totals = (
        _add_watermark(bars, delay)
        .groupBy("name", window)
        .agg(count("*").alias("bars"), *gold_metrics(True))
    )
    return totals.select(
        "name",
        _event_time_to_date("window.start").alias("window_start"),
        _event_time_to_date("window.end").alias("window_end"),
        *totals.drop("name", "window").columns,
    )


def _add_watermark(bars: DataFrame, delay: str) -> DataFrame:
    event_time = utc_midnight(date_add("date", EVENT_TIME_OFFSET_DAYS))
    return (
        bars.withColumn("clock", event_time)
        .filter(isnotnull("clock"))
        .withWatermark("clock", delay)
    )


def _event_time_to_date(event_time_col: str) -> Column:
    return date_sub(utc_day(event_time_col), EVENT_TIME_OFFSET_DAYS)
