"""Batch reconciliation of the data that the gold stream drops or withholds.

The stream finalizes a day once it has seen any later date. A bar is therefore late if an earlier delivery contains a
later date for any symbol, and the window for the latest date overall is still open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
)

from barlake.functions.parsing import parse_lines
from barlake.functions.values import is_blank
from barlake.operators.daily import aggregate_days
from barlake.operators.lookup import LookupTable
from barlake.workspace import materialize

LINE_OUTCOMES = ("blank", "undated", "late", "withheld", "in_gold")


def reconcile_late_bars(bars: DataFrame) -> DataFrame:
    """Recompute the full gold row for each symbol-day with `late_bars`, along with the `action` that corrects gold.

    The action is `insert` if the stream dropped all of the day's bars, or `update` if it emitted a partial aggregate.
    """
    dated_bars = bars.filter(isnotnull("date"))
    daily_metrics = aggregate_days(
        _compute_high_watermarks(dated_bars).join(dated_bars),
        count_if(_is_late()).alias("late_bars"),
        count("*").alias("bars"),
    )
    action = when(col("late_bars") == col("bars"), "insert").otherwise("update")
    return (
        daily_metrics.filter(col("late_bars") > 0)
        .withColumn("action", action)
        .drop("bars")
    )


def find_late_symbol_days(
    bars: DataFrame, after_delivery: int | None = None
) -> DataFrame:
    """Return each `name` and `date` that has late bars, with their count (`late_bars`) and `last_delivery`.

    If `after_delivery` is set, only bars from later deliveries are counted.
    """
    dated_bars = bars.filter(isnotnull("date"))
    recent_bars = (
        dated_bars
        if after_delivery is None
        else dated_bars.filter(col("delivery") > after_delivery)
    )
    late_bars = (
        _compute_high_watermarks(dated_bars).join(recent_bars).filter(_is_late())
    )
    return late_bars.groupBy("name", "date").agg(
        count("*").alias("late_bars"), F.max("delivery").alias("last_delivery")
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count files, total lines and lines per outcome for each delivery. Every line has exactly one outcome."""
    by_date = parse_lines(lines).groupBy(
        "delivery", is_blank("line").alias("is_blank"), "bar.date"
    )
    line_counts = materialize(by_date.count())
    outcome = (
        when(col("is_blank"), "blank")
        .when(isnull("date"), "undated")
        .when(_is_late(), "late")
        .when(col("date") == col("newest_overall"), "withheld")
        .otherwise("in_gold")
    )
    outcome_counts = (
        _compute_high_watermarks(line_counts)
        .join(line_counts)
        .groupBy("delivery")
        .agg(
            F.sum("count").alias("line_count"),
            *(
                F.sum(when(outcome == label, col("count")).otherwise(0)).alias(label)
                for label in LINE_OUTCOMES
            ),
        )
    )
    return (
        lines.groupBy("delivery")
        .agg(count_distinct("file_id").alias("files"))
        .join(outcome_counts, "delivery")
    )


def _compute_high_watermarks(df: DataFrame) -> LookupTable:
    """For each delivery, return the latest date in earlier deliveries and the latest date overall.

    The unpartitioned windows process only one row per delivery.
    """
    delivery_window = Window.orderBy("delivery")
    unbounded_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deliveries = df.groupBy("delivery").agg(F.max("date").alias("newest"))
    watermarks = deliveries.select(
        "delivery",
        F.max("newest")
        .over(delivery_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("newest_before"),
        F.max("newest").over(unbounded_window).alias("newest_overall"),
    )
    return LookupTable(watermarks, ["delivery"])


def _is_late() -> Column:
    return col("date") < col("newest_before")
