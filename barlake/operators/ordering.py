"""Distributed order statistics that avoid moving a whole table or a very large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    width_bucket,
)

from barlake.operators.lookup import LookupTable
from barlake.workspace import materialize, materialize_with_metrics

# Spark's exact median holds a group's distinct values in memory, so groups larger than this are clamped first.
MAX_MEDIAN_VALUES = 100_000
HISTOGRAM_BINS = 2048


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add a 1-based row number as `output_col`.

    Each range partition numbers its rows locally, then offsets them by the row count of the preceding partitions.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes = ordered.groupBy("_part").agg(
        count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    # One row per shuffle partition, so the unpartitioned window and the broadcast both stay small.
    offsets = sizes.select(
        "_part",
        (F.sum("rows").over(Window.orderBy("_part")) - col("last_id")).alias("_shift"),
    )
    return ordered.join(broadcast(offsets), "_part").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def clamp_for_median(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_values: int = MAX_MEDIAN_VALUES,
) -> DataFrame:
    """Clamp `columns`, which must be finite, so an exact `median` per key uses bounded memory for any group size.

    For each group with more than `max_values` rows, find an interval around the median containing at most that many
    values and clamp the rest to its bounds. All rows and the median are preserved, but the clamped columns must not
    be used for any other statistic.
    """
    ranges = (
        struct(F.min(name).alias("_low"), F.max(name).alias("_high")).alias(name)
        for name in columns
    )
    groups = df.groupBy(*keys).agg(count("*").alias("_inside"), *ranges)
    large_groups, metrics = materialize_with_metrics(
        groups.filter(col("_inside") > max_values), groups=count("*")
    )
    if not metrics["groups"]:
        return df
    clamped = df
    for name in columns:
        initial_bounds = large_groups.select(*keys, "_inside", f"{name}.*")
        bounds = _narrow_median_bounds(
            df.select(*keys, name), name, LookupTable(initial_bounds, keys), max_values
        )
        clamped = (
            bounds.join(clamped, "left")
            .withColumn(name, _clamp_to_bounds(name))
            .select(df.columns)
        )
    return clamped


def _narrow_median_bounds(
    df: DataFrame, column: str, bounds: LookupTable, max_values: int
) -> LookupTable:
    """Narrow each group's bounds to the median's histogram bin until they span at most `max_values` distinct values."""
    keys = bounds.keys
    needs_narrowing = (col("_inside") > max_values) & (col("_low") < col("_high"))
    window = Window.partitionBy(*keys)
    ranks = {
        "up_to": F.sum("rows").over(window.orderBy("least")),
        "half": F.sum("rows").over(window) / 2,
    }
    # For a single bin, these are its min and max. If the median falls between two bins, they are the two middle values.
    endpoints = (F.max("least"), F.min("most"))
    while not bounds.entries.filter(needs_narrowing).isEmpty():
        narrowed = (
            bounds.join(df)
            .filter(needs_narrowing)
            .withColumn(column, _clamp_to_bounds(column))
            .groupBy(*keys, width_bucket(column, "_low", "_high", HISTOGRAM_BINS))
            .agg(
                count("*").alias("rows"),
                F.min(column).alias("least"),
                F.max(column).alias("most"),
            )
            .withColumns(ranks)
            .filter("half BETWEEN up_to - rows AND up_to")
            .groupBy(*keys)
            .agg(
                when(count("*") == 1, F.sum("rows")).otherwise(2).alias("_inside"),
                least(*endpoints).alias("_low"),
                greatest(*endpoints).alias("_high"),
            )
        )
        bounds = LookupTable(
            bounds.entries.filter(~needs_narrowing).unionByName(narrowed), keys
        )
    return bounds


def _clamp_to_bounds(column: str) -> Column:
    """Clamp `column` to [`_low`, `_high`]. `least` and `greatest` skip nulls, so null bounds leave it unchanged."""
    return least(greatest(column, "_low"), "_high")
