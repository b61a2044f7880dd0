"""Extract common factors from daily price moves by principal component analysis (PCA) of the day-by-symbol matrix.

The matrix stays partitioned by symbol. Spark multiplies a set of day-indexed vectors by the matrix and its transpose.
Only those vectors are collected, so the data sent to the driver scales with the number of days, not symbols.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.types import DateType, DoubleType, IntegerType

from barlake.operators.series import (
    MIN_SHARED_DAYS,
    center_rows,
    iter_blocks,
    build_move_matrix,
    build_move_series,
    build_trading_calendar,
)
from barlake.schemas import struct
from barlake.sources.tables import create_empty_df
from barlake.workspace import materialize_with_metrics

FACTOR_SCHEMA = struct(
    day=DateType(),
    factor=IntegerType(),
    score=DoubleType(),
    variance_share=DoubleType(),
)

# Iterating on more vectors than factors makes the leading ones converge in far fewer passes.
OVERSAMPLING_VECTORS = 48

# A factor has converged when its residual is below this fraction of its eigenvalue.
TOLERANCE = 1e-3
MAX_PASSES = 500


class ConvergenceError(RuntimeError):
    """Raised when the iteration does not converge to the required tolerance."""


def extract_factors(
    gold: DataFrame,
    n_factors: int = 3,
    min_days: int = MIN_SHARED_DAYS,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Return each leading factor's daily `score` (a unit vector) and explained variance ratio (`variance_share`).

    Each symbol's moves are first standardized to zero mean and unit variance, and missing days are filled with 0.
    """
    spark = gold.sparkSession
    series, metrics = materialize_with_metrics(
        build_move_series(gold, min_days), squares=F.sum(size("days") - 1)
    )
    if not metrics["squares"]:
        return create_empty_df(spark, FACTOR_SCHEMA)

    calendar = build_trading_calendar(series)
    n_days = len(calendar)
    n_factors = min(n_factors, n_days)
    n_vectors = min(n_days, n_factors + OVERSAMPLING_VECTORS)
    product = np.random.default_rng(seed).normal(size=(n_days, n_vectors))
    for _ in range(max_passes):
        basis = np.linalg.qr(product).Q
        product = _multiply_by_gram(series, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:n_factors]
        eigenvectors = eigenvectors[:, ::-1][:, :n_factors]
        scores = basis @ eigenvectors
        residuals = np.linalg.norm(
            product @ eigenvectors - scores * eigenvalues, axis=0
        )
        if np.all(
            residuals <= TOLERANCE * np.maximum(eigenvalues, 1e-9 * eigenvalues[0])
        ):
            break
    else:
        raise ConvergenceError(f"the factors still changed after {max_passes} passes")

    # A component's sign is arbitrary. Make its largest-magnitude score positive so results are deterministic.
    scores *= np.sign(scores[np.abs(scores).argmax(axis=0), np.arange(n_factors)])
    columns = {
        "day": pa.array(np.repeat(calendar, n_factors), pa.date32()),
        "factor": np.tile(np.arange(1, n_factors + 1, dtype=np.int32), n_days),
        "score": scores.ravel(),
        "variance_share": np.tile(
            np.maximum(eigenvalues, 0.0) / metrics["squares"], n_days
        ),
    }
    return spark.createDataFrame(pa.table(columns), FACTOR_SCHEMA)


def _multiply_by_gram(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros_like(basis)
        for block in iter_blocks(batches):
            scaled = _standardize(build_move_matrix(block, calendar))
            partial_sum += scaled.T @ (scaled @ basis)
        nonzero_idx = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_idx, "value": partial_sum.ravel()[nonzero_idx]}
        )

    totals = (
        series.mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    product = np.zeros(basis.size)
    product[totals[0].to_numpy()] = totals[1].to_numpy()
    return product.reshape(basis.shape)


def _standardize(moves: np.ndarray) -> np.ndarray:
    deviations = center_rows(moves / np.nanmax(np.abs(moves), axis=1, keepdims=True))
    variances = np.sum(deviations**2, axis=1) / (np.sum(~np.isnan(moves), axis=1) - 1)
    return deviations / np.sqrt(variances)[:, None]
