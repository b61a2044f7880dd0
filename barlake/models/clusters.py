"""Cluster symbols by volatility and volume into risk groups that can share a screening threshold."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    median,
    stddev_pop,
    struct,
    when,
)

from barlake.functions.values import is_finite, has_multiple_values
from barlake.operators.ordering import clamp_for_median
from barlake.schemas import MOVE_COLUMN, SYMBOL_KEY
from barlake.workspace import materialize_with_metrics

FEATURE_COLUMNS = ("typical_move", "typical_volume")


def compute_symbol_features(gold: DataFrame, min_rows: int = 60) -> DataFrame:
    """Compute the exact median absolute move and median volume for each symbol with at least `min_rows` valid rows."""
    is_valid = (
        isnotnull("name")
        & is_finite(MOVE_COLUMN)
        & is_finite("volume_sum")
        & (col("volume_sum") > 0)
    )
    valid_rows = (
        gold.filter(is_valid)
        .select("name", F.abs(MOVE_COLUMN), "volume_sum")
        .toDF("name", *FEATURE_COLUMNS)
    )
    return (
        clamp_for_median(valid_rows, SYMBOL_KEY, FEATURE_COLUMNS)
        .groupBy("name")
        .agg(
            count("*").alias("rows"),
            *(median(name).alias(name) for name in FEATURE_COLUMNS)
        )
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_symbols(
    gold: DataFrame, clusters: int = 4, n_init: int = 2, seed: int = 0
) -> DataFrame:
    """Return the output of `compute_symbol_features` with a `cluster` ID, numbered from least to most volatile.

    K-means runs `n_init` times on the two standardized, log-transformed features, and the lowest-cost model is used.
    """
    stats = {
        name: struct(
            avg(log1p(name)), when(has_multiple_values(name), stddev_pop(log1p(name)))
        )
        for name in FEATURE_COLUMNS
    }
    features, stats = materialize_with_metrics(compute_symbol_features(gold), **stats)
    if not any(stddev for _, stddev in stats.values()):
        return features.withColumn("cluster", lit(0))

    def standardize_feature(name: str) -> Column:
        mean, stddev = stats[name]
        return (log1p(name) - mean) / stddev if stddev else lit(0.0)

    assembled = features.withColumn(
        "features", array_to_vector(array(*map(standardize_feature, FEATURE_COLUMNS)))
    )
    models = [
        KMeans(k=clusters, seed=seed + run, maxIter=100, tol=0.01).fit(assembled)
        for run in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(assembled).select(
        *features.columns, cluster_ids[col("prediction")].alias("cluster")
    )
