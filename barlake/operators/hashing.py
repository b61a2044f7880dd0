"""Locality-sensitive hashing (LSH) of move series, so that strongly correlated series tend to share a bucket.

A bucket ID encodes the signs of random projections of a short window of moves (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Windowing prevents a late listing or a single outlier from masking a pair.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.operators.series import center_rows, iter_blocks, build_move_matrix

# A symbol is hashed in a window only if it has data for this fraction of the window. The same fraction of the
# symbol's days must fall in such windows.
MIN_COVERAGE = 0.8

# Days with less than this fraction of the busiest day's symbol count are not hashed, as they would add gaps to other
# symbols' windows. A symbol with enough such days to mask a pair is flagged `ragged` and compared with all others.
MIN_DAY_SHARE = 0.02

NO_BUCKET = -1


class Bands(NamedTuple):
    """LSH hash functions. Each band has a calendar window and one random projection vector per bit."""

    calendar: np.ndarray
    starts: np.ndarray
    directions: np.ndarray

    @classmethod
    def draw(
        cls,
        calendar: np.ndarray,
        num_bits: int,
        correlation: float,
        num_days: int,
        expected_collisions: float,
        seed: int,
    ) -> "Bands":
        """Sample enough bands for `expected_collisions` of a pair with `correlation` on `num_days` consecutive days."""
        window_size = min(num_days // 2, len(calendar))
        collision_prob = (1 - math.acos(correlation) / math.pi) ** num_bits
        bands_per_day = (
            expected_collisions / collision_prob / (num_days - window_size + 1)
        )
        last_start = len(calendar) - window_size
        starts = (
            np.linspace(0, last_start, math.ceil(bands_per_day * (last_start + 1)))
            .round()
            .astype(int)
        )
        return cls(
            calendar,
            starts,
            np.random.default_rng(seed).normal(
                size=(len(starts), window_size, num_bits)
            ),
        )

    def assign(self, series: DataFrame) -> DataFrame:
        """Add `buckets` and a `ragged` flag that marks series too sparse to hash reliably."""
        return series.mapInArrow(
            self._assign,
            f"{series.schema.toDDL()}, buckets array<bigint>, ragged boolean",
        )

    def _assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            moves = build_move_matrix(block, self.calendar)
            num_days = pc.list_value_length(block["days"]).to_numpy()
            buckets, hashed_days = self._hash(moves)
            off_calendar_days = num_days - np.count_nonzero(~np.isnan(moves), axis=1)
            is_sparse = (hashed_days < MIN_COVERAGE * num_days) | (
                off_calendar_days > (1 - MIN_COVERAGE) * self.directions.shape[1]
            )
            bucket_lists = pa.array(
                [row[row != NO_BUCKET] for row in buckets], pa.list_(pa.int64())
            )
            yield block.append_column("buckets", bucket_lists).append_column(
                "ragged", pa.array(is_sparse)
            )

    def _hash(self, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, window_size, num_bits = self.directions.shape
        is_present = ~np.isnan(moves)
        median_centered = np.where(
            is_present,
            moves - np.ma.median(np.ma.masked_invalid(moves), axis=1).data[:, None],
            0.0,
        )
        buckets = np.full((len(moves), len(self.starts)), NO_BUCKET)
        is_hashed = np.zeros_like(is_present)
        for band, start in enumerate(self.starts):
            window = slice(start, start + window_size)
            has_coverage = is_present[:, window].mean(axis=1) >= MIN_COVERAGE
            # Odd bands skip per-window centering to detect pairs that share a slow drift.
            centered = (
                median_centered[:, window]
                if band % 2
                else center_rows(moves[:, window])
            )
            signatures = (centered @ self.directions[band] > 0) @ (
                1 << np.arange(num_bits)
            )
            buckets[has_coverage, band] = band << num_bits | signatures[has_coverage]
            is_hashed[has_coverage, window] = True
        return buckets, (is_hashed & is_present).sum(axis=1)
