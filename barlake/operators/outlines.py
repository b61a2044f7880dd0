"""Quantized move series for cheaply pruning most symbol pairs without losing any strongly correlated pair."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.operators.series import center_rows, iter_blocks, build_move_matrix

# Maximum absolute value of a series after scaling.
MAX_ABS_VALUE = 1e6

# Sized so that comparing one chunk against a full block fits in the CPU cache.
CHUNK_ROWS = 128

# A quantized series stores one byte per trading day from `start`, in units of `step` on an arcsinh (near-log) scale.
QUANTIZED_SCHEMA = "start bigint, step double, codes binary"
GREATEST_CODE, NO_MOVE = 127, -128


class Outlines(NamedTuple):
    """Approximate series, one per row of `values`, each centered and scaled separately, with 0 where not `present`.

    Apart from float32 rounding, the absolute error of a value is at most its row's `error` times `hypot(1, value)`.
    """

    values: np.ndarray
    present: np.ndarray
    error: np.ndarray

    @classmethod
    def of_moves(cls, moves: np.ndarray) -> "Outlines":
        """Build `Outlines` from a move matrix in which NaN marks missing moves."""
        values = center_rows(moves)
        max_abs = np.abs(values).max(
            axis=1, initial=np.finfo(float).tiny, keepdims=True
        )
        arrays = (
            values / max_abs * MAX_ABS_VALUE,
            ~np.isnan(moves),
            np.zeros(len(moves)),
        )
        return cls(*(array.astype(np.float32) for array in arrays))

    @classmethod
    def of_codes(cls, quantized: pa.Table) -> "Outlines":
        """Build `Outlines` by dequantizing the output of `add_quantized_moves`."""
        start = quantized["start"].to_numpy()[:, None]
        step = quantized["step"].to_numpy()
        end = start + pc.binary_length(quantized["codes"]).to_numpy()[:, None]
        days = np.arange(start.min(), end.max())
        codes = np.full((len(quantized), len(days)), NO_MOVE, np.int8)
        codes[(start <= days) & (days < end)] = np.frombuffer(
            b"".join(quantized["codes"].to_pylist()), np.int8
        )
        present = codes != NO_MOVE
        arrays = np.sinh(codes * present * step[:, None]), present, np.expm1(step / 2)
        return cls(*(array.astype(np.float32) for array in arrays))

    def take(self, rows: np.ndarray | slice) -> "Outlines":
        return Outlines(*(array[rows] for array in self))


def add_quantized_moves(series: DataFrame, calendar: np.ndarray) -> DataFrame:
    """Add the `QUANTIZED_SCHEMA` columns, a tenth the size of the series. `calendar` must cover all days in `series`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.record_batch(
                dict(zip(block.column_names, block.columns))
                | quantize_moves(build_move_matrix(block, calendar))
            )

    return series.mapInArrow(encode, f"{series.schema.toDDL()}, {QUANTIZED_SCHEMA}")


def quantize_moves(moves: np.ndarray) -> dict[str, pa.Array]:
    """Quantize non-constant rows into `QUANTIZED_SCHEMA` columns. An outlier barely affects other moves' precision."""
    present = ~np.isnan(moves)
    centered = moves - np.nanmedian(moves, axis=1, keepdims=True)
    abs_deviations = np.where(centered == 0, np.nan, np.abs(centered))
    scale = np.maximum(
        np.nanmedian(abs_deviations, axis=1),
        np.nanmax(abs_deviations, axis=1) / MAX_ABS_VALUE,
    )
    scaled = np.arcsinh(centered / scale[:, None])
    step = np.nanmax(np.abs(scaled), axis=1) / GREATEST_CODE
    codes = np.where(present, np.rint(scaled / step[:, None]), NO_MOVE).astype(np.int8)
    start = present.argmax(axis=1)
    end = present.shape[1] - present[:, ::-1].argmax(axis=1)
    encoded_rows = [
        row[row_start:row_end].tobytes()
        for row, row_start, row_end in zip(codes, start, end)
    ]
    return {
        "start": pa.array(start),
        "step": pa.array(step),
        "codes": pa.array(encoded_rows),
    }


def find_candidate_pairs(
    left: Outlines, right: Outlines | None, threshold: float, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs with at least `min_days` shared days whose correlation may reach `threshold`.

    False positives are possible, but false negatives are not. If `right` is None, find pairs within `left`.
    """
    y, has_y, error_y = (array.T for array in right or left)
    roundoff = 4 * (len(y) + 8) * float(np.finfo(np.float32).eps)
    roundoff_factor = 1 - math.copysign(roundoff, threshold)
    squared_y = y**2
    is_candidate = np.zeros((len(left.error), len(error_y)), bool)
    for start in range(0, len(is_candidate), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        x, has_x, error_x = left.take(chunk)
        days = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        sum_sq_x = x**2 @ has_y
        sum_sq_y = has_x @ squared_y
        inv_days = 1 / np.maximum(days, 1)
        covariance = x @ y - sum_x * sum_y * inv_days
        variance_x = np.maximum(roundoff_factor * sum_sq_x - sum_x**2 * inv_days, 0)
        variance_y = np.maximum(roundoff_factor * sum_sq_y - sum_y**2 * inv_days, 0)
        # The correlation changes by at most twice the norm of the error divided by the norm of the series.
        margin = (roundoff + 2 * error_x[:, None] + 2 * error_y) * np.sqrt(
            (days + sum_sq_x) * (days + sum_sq_y)
        )
        is_candidate[chunk] = (days >= min_days) & (
            covariance + margin >= threshold * np.sqrt(variance_x * variance_y)
        )
    return np.nonzero(is_candidate if right else np.triu(is_candidate, 1))
