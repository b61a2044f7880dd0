"""Approximate frequent values and quantiles from fixed-size sketches, in one scan and without shuffling input rows.

Spark merges all sketches of a group in a single task, and a large scan produces hundreds of thousands of them. To
avoid that bottleneck, sketches are merged in salted buckets and the bucket results are combined as ordinary rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

SKETCH_BUCKETS = 128

# Number of values retained per bucket. Count and rank errors are at most the group size divided by this.
RESOLUTION = 1000


def estimate_frequent_values(
    df: DataFrame, keys: Sequence[str], column: str, min_share: float
) -> DataFrame:
    """Return, per key, the values whose estimated `count` is at least `min_share` of the column's non-null `total`."""
    sketch = expr(f"approx_top_k({column}, {RESOLUTION}, {4 * RESOLUTION})")
    buckets = _group_by_salted_keys(df.filter(isnotnull(column)), keys).agg(
        sketch.alias("top"), count("*").alias("size")
    )
    # Drop values too rare to matter at this resolution. For a nearly unique column, this drops all of them.
    frequent = F.filter("top", lambda entry: entry["count"] * RESOLUTION >= col("size"))
    # Encode the bucket size as the count of a null item, so that the largest summed count is the total.
    with_size = array_append(
        frequent, struct(lit(None).alias("item"), col("size").alias("count"))
    )
    return (
        buckets.select(*keys, inline(with_size).alias(column, "count"))
        .groupBy(*keys, column)
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.max("count").over(Window.partitionBy(*keys)))
        .filter(isnotnull(column) & (col("count") >= min_share * col("total")))
    )


def compute_quantile_points(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Approximate the column's distribution per key with a bounded number of quantile points, each with a `weight`.

    The weights sum to `RESOLUTION` times the number of values. Points from different keys can be pooled.
    """
    midpoints = ", ".join(f"{(step + 0.5) / RESOLUTION}D" for step in range(RESOLUTION))
    sketch = expr(f"percentile_approx({column}, array({midpoints}), {4 * RESOLUTION})")
    buckets = _group_by_salted_keys(df, keys).agg(
        sketch.alias("points"), count(column).alias("weight")
    )
    return buckets.select(*keys, explode("points").alias(column), "weight")


def _group_by_salted_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.groupBy(*keys, (spark_partition_id() % SKETCH_BUCKETS).alias("lane"))
