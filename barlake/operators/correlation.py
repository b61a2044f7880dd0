"""Find symbol pairs whose daily moves are strongly correlated over their shared days.

Only pairs close to qualifying are materialized as rows. Symbols are split into blocks of bounded size, and each pair
of blocks (a tile) is compared by matrix multiplication. A large all-pairs comparison therefore becomes many tasks of
normal size.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barlake.operators.hashing import MIN_DAY_SHARE, Bands
from barlake.operators.lookup import LookupTable
from barlake.operators.ordering import add_global_row_number
from barlake.operators.outlines import (
    Outlines,
    add_quantized_moves,
    find_candidate_pairs,
)
from barlake.operators.series import (
    BLOCK_SYMBOLS,
    MIN_SHARED_DAYS,
    center_rows,
    build_move_matrix,
    build_move_series,
    build_trading_calendar,
)
from barlake.workspace import materialize, materialize_with_metrics

# Mean number of symbols per LSH bucket. Smaller buckets need more bands; larger ones need more comparisons.
BUCKET_SYMBOLS = 128

# Expected bucket collisions per pass for a pair at the threshold with the minimum number of shared days.
COLLISIONS_PER_PASS = 1.5

# Stop once the estimated number of missed pairs falls below this fraction of the pairs found.
MAX_MISS_RATE = 0.05

# Each exact-search task compares about this many materialized blocks against the same number of others.
BLOCKS_PER_PARTITION = 8

BLOCK_SCHEMA = "block bigint, first int, last int, names array<string>, days array<int>, moves binary"
PAIR_SCHEMA = "name_a string, name_b string, shared_days bigint, correlation double"

# Columns that identify a tile: a pair of blocks within one LSH bucket.
TILE_KEYS = ("bucket", "low", "high")


def find_correlated_pairs(
    gold: DataFrame,
    threshold: float,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return all pairs with at least `min_days` shared days and a Pearson correlation >= `threshold` on those days.

    The result has `name_a` < `name_b`, `shared_days` and `correlation`. Blocks whose date ranges overlap too little
    are never compared. For overlapping symbols, no index can safely prune a pair because each pair has its own set of
    shared days. Computation is therefore quadratic in the number of such symbols, but shuffle size is not.
    """
    tiles = find_overlapping_tiles(
        materialize(build_move_series(gold, min_days)), min_days, block_symbols
    )
    return _correlate_tiles(tiles.filter("block <= partner"), threshold, min_days)


def find_overlapping_tiles(
    series: DataFrame, min_days: int, block_symbols: int
) -> DataFrame:
    """Return one row per `block` and `partner` block whose date ranges overlap by at least `min_days`."""
    blocks = _materialize_blocks(series, block_symbols)
    return _pair_overlapping_blocks(blocks, blocks, min_days)


def _materialize_blocks(series: DataFrame, block_symbols: int) -> DataFrame:
    """Sort series by first day and pack them into one row per block. `moves` holds a `names` x `days` matrix."""

    def pack_block(key: tuple[pa.Scalar], members: pa.Table) -> pa.Table:
        days = np.unique(pc.list_flatten(members["days"]).to_numpy())
        metadata = {"block": [key[0].as_py()], "first": days[:1], "last": days[-1:]}
        names = members["name"].to_pylist()
        moves = build_move_matrix(members, days).tobytes()
        return pa.table(
            {**metadata, "names": [names], "days": [days], "moves": [moves]}
        )

    with_ranges = series.withColumns(
        {"first": array_min("days"), "last": array_max("days")}
    )
    block_id = floor((col("place") - 1) / block_symbols)
    members = add_global_row_number(
        with_ranges, ["first", "last", "name"], "place"
    ).withColumn("block", block_id)
    # Each pair of partitions becomes a task, so a few partitions are enough to keep all cores busy.
    min_partitions = math.ceil(
        2 * math.sqrt(series.sparkSession.sparkContext.defaultParallelism)
    )
    num_partitions = max(
        math.ceil(members.count() / block_symbols / BLOCKS_PER_PARTITION),
        min_partitions,
    )
    by_block = members.repartitionByRange(num_partitions, "block").groupBy("block")
    return materialize(by_block.applyInArrow(pack_block, BLOCK_SCHEMA))


def _pair_overlapping_blocks(
    blocks: DataFrame, partners: DataFrame, min_days: int
) -> DataFrame:
    """Pair blocks that overlap by at least `min_days`. The Cartesian join reads both in place, avoiding a shuffle."""
    partners = partners.toDF(
        "partner", *(f"partner_{name}" for name in partners.columns[1:])
    )
    overlap = least("last", "partner_last") - greatest("first", "partner_first") + 1
    return blocks.hint("shuffle_replicate_nl").join(partners, overlap >= min_days)


def _correlate_tiles(tiles: DataFrame, threshold: float, min_days: int) -> DataFrame:
    def unpack_block(
        tile: pa.StructScalar, prefix: str, days: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        names = tile[f"{prefix}names"].values
        block_days = tile[f"{prefix}days"].values.to_numpy()
        moves = np.frombuffer(tile[f"{prefix}moves"].as_buffer()).reshape(
            len(names), len(block_days)
        )
        return names, moves.take(np.searchsorted(block_days, days), axis=1)

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                days = np.intersect1d(
                    tile["days"].values.to_numpy(),
                    tile["partner_days"].values.to_numpy(),
                )
                partner = (
                    None
                    if tile["block"] == tile["partner"]
                    else unpack_block(tile, "partner_", days)
                )
                yield from _correlate_blocks(
                    unpack_block(tile, "", days), partner, threshold, min_days
                ).to_batches()

    return tiles.mapInArrow(correlate_batches, PAIR_SCHEMA)


def approx_correlated_pairs(
    gold: DataFrame,
    threshold: float,
    min_days: int = MIN_SHARED_DAYS,
    bucket_symbols: int = BUCKET_SYMBOLS,
    seed: int = 0,
) -> DataFrame:
    """Approximate `find_correlated_pairs` with high recall, no false positives and near-linear cost in symbol count.

    Uses locality-sensitive hashing (LSH) to compare only symbols that share a bucket. Symbols too sparse to hash are
    compared with all others. Passes repeat with new hash functions until few pairs are likely to be missing. Misses
    are estimated as the number of pairs that collided exactly once, divided by the expected collisions per pair.

    Series are replicated to their buckets quantized to one byte per day. Exact moves are joined in only to verify
    candidate pairs.
    """
    series, metrics = materialize_with_metrics(
        build_move_series(gold, min_days), symbols=F.count("*")
    )
    num_bits = round(math.log2(max(metrics["symbols"] / bucket_symbols, 2)))
    calendar = build_trading_calendar(series, MIN_DAY_SHARE)
    quantized = add_quantized_moves(series, build_trading_calendar(series))
    pairs = None
    for num_passes in count(1):
        bands = Bands.draw(
            calendar,
            num_bits,
            threshold,
            min_days,
            COLLISIONS_PER_PASS,
            seed + num_passes,
        )
        hashed, metrics = materialize_with_metrics(
            bands.assign(quantized).drop("days", "moves"), ragged=count_if("ragged")
        )
        candidates = materialize(
            _candidates(
                _assign_bucket_tiles(hashed.filter("NOT ragged")), threshold, min_days
            )
        )
        verified = _verify_candidates(candidates, series, threshold, min_days)
        collisions = verified.unionByName(
            candidates.drop("tile"), allowMissingColumns=True
        )
        pairs, pair_counts = _count_collisions(
            collisions if pairs is None else collisions.unionByName(pairs)
        )
        # Until even the worst-case pair is unlikely to be missed, add a margin in case the count is low by chance.
        expected_collisions = num_passes * COLLISIONS_PER_PASS
        safety_margin = 3 if math.exp(-expected_collisions) > MAX_MISS_RATE else 0
        if (
            pair_counts["met_once"] + safety_margin
        ) / expected_collisions <= MAX_MISS_RATE * pair_counts["pairs"]:
            break
    pairs = pairs.drop("meetings")
    if metrics["ragged"]:
        sparse_symbols = LookupTable(hashed.filter("ragged").select("name"), ["name"])
        return pairs.unionByName(
            _correlate_with_all(sparse_symbols, series, threshold, min_days)
        )
    return pairs


def _count_collisions(collisions: DataFrame) -> tuple[DataFrame, dict]:
    exact_stats = (F.max(name).alias(name) for name in ("shared_days", "correlation"))
    pairs = collisions.groupBy("name_a", "name_b").agg(
        *exact_stats, F.sum("meetings").alias("meetings")
    )
    qualifying = pairs.dropna(subset="correlation")
    return materialize_with_metrics(
        qualifying, pairs=F.count("*"), met_once=count_if(col("meetings") == 1)
    )


def _assign_bucket_tiles(hashed: DataFrame) -> DataFrame:
    """Assign each quantized series a `block` per bucket and replicate it to every tile that includes that block."""
    members = hashed.withColumn("bucket", explode("buckets"))
    block_counts = members.groupBy("bucket").agg(
        ceil(F.count("*") / BLOCK_SYMBOLS).alias("blocks")
    )
    with_counts = (
        LookupTable(block_counts.filter("blocks > 1"), ["bucket"])
        .join(members, "left")
        .fillna(1, "blocks")
    )
    block_id = pmod(xxhash64("name"), col("blocks"))
    partner_ids = sequence(lit(0), col("blocks") - 1)
    low = least(block_id, "partner").alias("low")
    high = greatest(block_id, "partner").alias("high")
    replicated = with_counts.withColumn("partner", explode(partner_ids))
    return replicated.select(
        "name", "start", "step", "codes", block_id.alias("block"), "bucket", low, high
    )


def _candidates(tiles: DataFrame, threshold: float, min_days: int) -> DataFrame:
    """Return pairs that pass the quantized prefilter, with their collision count (`meetings`) and first `tile`."""

    def prefilter_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block_id)
            for block_id in (low, high)
        )
        outlines = Outlines.of_codes(tile)
        right_outlines = None if low == high else outlines.take(right)
        left_idx, right_idx = find_candidate_pairs(
            outlines.take(left), right_outlines, threshold, min_days
        )
        key_columns = {name: tile[name].take(left[left_idx]) for name in TILE_KEYS}
        return pa.table(
            _order_pair_names(
                tile["name"].take(left[left_idx]), tile["name"].take(right[right_idx])
            )
            | key_columns
        )

    collisions = tiles.groupBy(*TILE_KEYS).applyInArrow(
        prefilter_tile, "name_a string, name_b string, bucket long, low long, high long"
    )
    return collisions.groupBy("name_a", "name_b").agg(
        F.count("*").alias("meetings"), F.min(struct(*TILE_KEYS)).alias("tile")
    )


def _verify_candidates(
    candidates: DataFrame, series: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Return the candidates that qualify on exact moves, possibly with duplicates.

    Each series is shuffled once per tile, regardless of how many candidate pairs it has there.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        moves = build_move_matrix(
            tile, np.unique(pc.list_flatten(tile["days"]).to_numpy())
        )
        return _correlate_blocks((tile["name"], moves), None, threshold, min_days)

    members = candidates.select(
        "tile.*", explode(array("name_a", "name_b")).alias("name")
    ).distinct()
    return (
        members.join(series.hint("merge"), "name")
        .groupBy(*TILE_KEYS)
        .applyInArrow(correlate_tile, PAIR_SCHEMA)
    )


def _correlate_with_all(
    symbols: LookupTable, series: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Return the qualifying pairs that include at least one of `symbols`."""
    selected, others = (
        _materialize_blocks(symbols.join(series, how, may_be_hot=False), BLOCK_SYMBOLS)
        for how in ("left_semi", "left_anti")
    )
    # Use negative IDs so the selected blocks sort before all others.
    selected = selected.withColumn("block", -1 - col("block"))
    tiles = _pair_overlapping_blocks(selected, selected, min_days).union(
        _pair_overlapping_blocks(selected, others, min_days)
    )
    return _correlate_tiles(tiles.filter("block <= partner"), threshold, min_days)


def _correlate_blocks(
    left: tuple[pa.Array, np.ndarray],
    right: tuple[pa.Array, np.ndarray] | None,
    threshold: float,
    min_days: int,
) -> pa.Table:
    """Return qualifying pairs across two day-aligned (names, moves) blocks, or within `left` if `right` is None."""
    (left_names, left_moves), (right_names, right_moves) = left, right or left
    right_outlines = Outlines.of_moves(right_moves) if right else None
    left_idx, right_idx = find_candidate_pairs(
        Outlines.of_moves(left_moves), right_outlines, threshold, min_days
    )

    shared_days = np.zeros(len(left_idx), np.int64)
    correlation = np.zeros(len(left_idx))
    for offset in range(0, len(left_idx), BLOCK_SYMBOLS):
        chunk = slice(offset, offset + BLOCK_SYMBOLS)
        shared_days[chunk], correlation[chunk] = _correlate_rows(
            left_moves[left_idx[chunk]], right_moves[right_idx[chunk]]
        )
    pairs = _order_pair_names(left_names.take(left_idx), right_names.take(right_idx))
    return pa.table(
        {**pairs, "shared_days": shared_days, "correlation": correlation}
    ).filter(correlation >= threshold)


def _order_pair_names(left: pa.Array, right: pa.Array) -> dict[str, pa.Array]:
    return {
        "name_a": pc.min_element_wise(left, right),
        "name_b": pc.max_element_wise(left, right),
    }


def _correlate_rows(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise shared-day counts and exact correlations (NaN if either row is constant on the shared days)."""
    shared_mask = ~np.isnan(left + right)
    left, right = np.where(shared_mask, left, np.nan), np.where(
        shared_mask, right, np.nan
    )
    both_vary = np.all(
        [np.nanmax(side, axis=1) > np.nanmin(side, axis=1) for side in (left, right)],
        axis=0,
    )
    x, y = center_rows(left), center_rows(right)
    norm_product = np.where(
        both_vary, np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1), np.nan
    )
    return shared_mask.sum(axis=1), np.sum(x * y, axis=1) / norm_product
