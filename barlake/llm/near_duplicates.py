"""Group near-duplicate documents using HyperMinHash LSH, with verification on the full shingle sets.

1. Sketch every text. Identical shingle sets are deduplicated to their smallest id, so exact duplicates add no more work.
2. Bucket the sketches by each band of registers. Only *candidates*, documents that share a bucket, are read again.
3. Compare each candidate with its *leader*, the most central document in any of its buckets. This links nearly all
   of a near-duplicate group in linear time, regardless of its size.
4. Exhaustively compare cross-group pairs in buckets that still contain multiple groups. This is the only non-linear
   step: a document that narrowly misses a large group must be compared with all of its members.
5. Compute connected components over the verified edges.

Comparisons run in *tiles* of bounded size, so a hot bucket is spread over many tasks, and each tile returns a spanning
forest rather than all matching pairs. Buckets and candidate lists are never truncated.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from barlake.llm.arrays import parent_indices, concat_ranges, find_runs, slice_by_budget
from barlake.llm.batches import (
    column,
    select_id_and_text,
    to_list_array,
    map_groups,
    map_pieces,
    to_numpy_columns,
)
from barlake.llm.components import find_connected_components
from barlake.llm.hyperminhash import (
    BUCKETS,
    LshBanding,
    SharedShingles,
    estimate_jaccard,
    may_reach_threshold,
    build_shingle_sets,
    sketch,
)
from barlake.llm.id_sets import IdSet
from barlake.operators.lookup import LookupTable
from barlake.workspace import materialize

# Target documents per block; a tile has one or two blocks. Every SHINGLES_PER_DOCUMENT shingles count as an extra document.
BLOCK_DOCUMENTS = 200
SHINGLES_PER_DOCUMENT = 4000
PAIRS_PER_CHUNK = 20_000

# Values of the `side` column. Two-block tiles compare across blocks; single-block tiles compare within the block.
ONLY_BLOCK, FIRST_BLOCK, SECOND_BLOCK = 0, 1, 2
# Sentinel `band` for tiles that are not tied to a single bucket.
ANY_BAND = -1


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (smallest id in its component) and `kept` (the two ids match).

    Two documents are linked if the exact Jaccard similarity of their shingle sets is at least `threshold`. Shingles
    are compared by 64-bit hash. The LSH false negative rate for a pair at the threshold is below 1 in 100,000.

    Rows with no words or a null id are never linked and always kept. Rows that share an id are treated as one
    document with the edges of all their texts, but each row is still returned. Texts are never truncated.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    comparator = _DocumentComparator(shingle_words, threshold)
    texts = select_id_and_text(documents, id_column, text_column)
    banded = materialize(
        map_pieces(
            texts,
            comparator.band,
            "id long, size long, digest binary, buckets array<long>",
        )
    )
    eligible = banded.filter("size > 0 AND id IS NOT NULL")
    first_aggs = (first(name).alias(name) for name in ("size", "buckets"))
    distinct_docs = materialize(
        eligible.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("rows"), *first_aggs
        )
    )
    canonical_ids = LookupTable(
        distinct_docs.filter("rows > 1").selectExpr("digest", "id AS other"), ["digest"]
    )
    exact_edges = canonical_ids.join(eligible.select("id", "digest")).drop("digest")

    members = _find_candidate_buckets(distinct_docs, block_documents)
    candidate_texts = IdSet(members).keep(texts)
    candidates = materialize(
        map_pieces(
            candidate_texts,
            comparator.sketch,
            "id long, size long, sketch binary, text string",
        )
    )
    leader_edges = materialize(
        comparator.confirm(_build_leader_tiles(members), candidates)
    )
    remaining_edges = comparator.confirm(
        comparator.screen(_build_remaining_tiles(members, leader_edges), candidates),
        candidates,
    )

    components = find_connected_components(
        exact_edges.union(leader_edges).union(remaining_edges)
    )
    component_id = coalesce("component_id", "id")
    return banded.join(components, "id", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    groups = group_near_duplicates(
        select_id_and_text(documents, id_column, text_column),
        shingle_words,
        threshold,
        "id",
    )
    id_counts = groups.filter("id IS NOT NULL").groupBy("id", "kept").count()
    duplicates = materialize(id_counts.filter("NOT kept OR count > 1"))
    repeated_ids = IdSet(duplicates.filter("kept"))
    rows = documents.select(
        column(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    deduplicated = IdSet(duplicates).drop(rows)
    if len(repeated_ids):
        min_text_row = min_by("row", coalesce(col("row")[text_column], lit("")))
        deduplicated = deduplicated.union(
            repeated_ids.keep(rows).groupBy("id").agg(min_text_row)
        )
    return deduplicated.select("row.*")


def _find_candidate_buckets(
    distinct_docs: DataFrame, block_documents: int
) -> DataFrame:
    """Return `bucket`, `band`, `id`, `load` (in blocks) and `centrality` for each member of a multi-document bucket."""
    load = (1 + floor(col("size") / SHINGLES_PER_DOCUMENT)) / block_documents
    entries = distinct_docs.select(
        "id", load.alias("load"), posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("id"))
    return materialize(
        entries.join(shared_buckets, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per leader and block of its followers. The leader sorts first, so its id becomes their label."""
    leader_rank = struct("centrality", col("id").alias("leader"))
    leaders = materialize(
        members.groupBy("bucket").agg(F.max(leader_rank).alias("best"))
    )
    leaders_by_doc = members.join(leaders, "bucket").groupBy("id")
    followers = materialize(
        leaders_by_doc.agg(
            F.max("best")["leader"].alias("leader"), F.max("load").alias("load")
        ).filter("id != leader")
    )
    block_counts = materialize(
        followers.groupBy("leader").agg(ceil(F.sum("load")).alias("blocks"))
    )
    follower_rows = followers.join(block_counts, "leader").select(
        "leader", _block_id("blocks").alias("block"), "id"
    )
    leader_rows = block_counts.select(
        "leader", explode(sequence(lit(0), col("blocks") - 1)), "leader"
    )
    return follower_rows.union(leader_rows).select(
        xxhash64("leader", "block").alias("group"),
        lit(ANY_BAND).alias("band"),
        lit(ONLY_BLOCK).alias("side"),
        (col("id") != col("leader")).alias("follows"),
        col("id").alias("label"),
        "id",
    )


def _build_remaining_tiles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest group (`host`)."""
    label = coalesce("other", "id").alias("label")
    labelled = materialize(
        members.join(edges, "id", "left").select("bucket", "band", "id", "load", label)
    )
    group_sizes = labelled.groupBy("bucket", "label").count()
    largest_group = max_by("label", struct("count", "label")).alias("host")
    buckets = materialize(
        group_sizes.groupBy("bucket")
        .agg(count("*").alias("groups"), largest_group)
        .filter("groups > 1")
    )
    unresolved = materialize(
        labelled.join(buckets, "bucket").withColumn(
            "follows", col("label") != col("host")
        )
    )

    member_columns = ("id", "label", "follows", "load")
    # A document that narrowly misses a group shares many buckets with it. Deduplicate to compare them only once.
    largest_group_comparisons = unresolved.select(
        col("host").alias("site"), lit(ANY_BAND).alias("band"), *member_columns
    ).distinct()
    smaller_group_comparisons = unresolved.filter("follows AND groups > 2").select(
        "bucket", "band", *member_columns
    )
    return _assign_tiles(
        materialize(largest_group_comparisons.union(smaller_group_comparisons))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Per `site`, pair smaller-group (left) blocks with largest-group (right) blocks, or each other if there are none."""
    is_left = col("follows")
    left_blocks = col("guest_blocks")
    right_blocks = col("host_blocks")
    block_counts = members.groupBy("site", "band").agg(
        ceil(F.sum(when(is_left, col("load")))).alias("guest_blocks"),
        ceil(F.sum(when(~is_left, col("load")))).alias("host_blocks"),
    )
    block = when(is_left, _block_id("guest_blocks")).otherwise(
        left_blocks + _block_id("host_blocks")
    )
    paired_blocks = coalesce(
        when(is_left, sequence(left_blocks, left_blocks + right_blocks - 1)),
        sequence(lit(0), left_blocks - 1),
    )
    replicated = members.join(materialize(block_counts), ["site", "band"]).withColumn(
        "partner", explode(paired_blocks)
    )
    paired_block = col("partner")
    return replicated.select(
        xxhash64(
            "site", "band", least(block, paired_block), greatest(block, paired_block)
        ).alias("group"),
        "band",
        when(block == paired_block, ONLY_BLOCK)
        .when(block < paired_block, FIRST_BLOCK)
        .otherwise(SECOND_BLOCK)
        .alias("side"),
        "follows",
        "label",
        "id",
    )


def _block_id(block_count_column: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_column))


class _DocumentComparator:
    """Executor-side logic for sketching texts and comparing rows with different labels within a tile."""

    def __init__(self, shingle_words: int, threshold: float):
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator()
        self._banding = LshBanding(threshold)

    def band(self, batch: pa.RecordBatch) -> tuple:
        shingle_sets = build_shingle_sets(batch["text"], self._shingle_words)
        digests = [
            hashlib.sha256(shingle_sets[row]).digest()[:16] for row in range(len(batch))
        ]
        band_keys = self._banding.keys(sketch(shingle_sets))
        return (
            batch["id"],
            shingle_sets.sizes,
            digests,
            to_list_array(
                band_keys.ravel(), np.arange(len(batch) + 1) * self._banding.bands
            ),
        )

    def sketch(self, batch: pa.RecordBatch) -> tuple:
        shingle_sets = build_shingle_sets(batch["text"], self._shingle_words)
        return (
            batch["id"],
            shingle_sets.sizes,
            [registers.tobytes() for registers in sketch(shingle_sets)],
            batch["text"],
        )

    def screen(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Filter to rows with a possible match in their tile, using sketches alone. Only these rows need their text."""

        def filter_candidate_rows(batch: pa.RecordBatch) -> list:
            registers = np.frombuffer(
                b"".join(batch["sketch"].to_pylist()), np.uint16
            ).reshape(-1, BUCKETS)
            is_candidate = np.zeros(len(batch), bool)
            for pairs in self._plausible_pairs(
                batch, registers, batch["size"].to_numpy()
            ):
                is_candidate[pairs] = True
            return batch.select(tile_columns).filter(is_candidate).columns

        tile_columns = tiles.columns
        with_sketches = tiles.join(candidates.drop("text"), "id")
        return map_groups(
            with_sketches,
            filter_candidate_rows,
            ", ".join(f"`{name}` {dtype}" for name, dtype in tiles.dtypes),
        )

    def confirm(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify pairs and return edges (`id`, `other`) from each label to the first connected label in its tile."""
        with_texts = tiles.join(candidates.select("id", "text"), "id")
        return map_groups(
            with_texts,
            self._spanning_forest,
            "id long, other long",
            order=["follows", "label"],
        )

    def _spanning_forest(self, batch: pa.RecordBatch) -> tuple:
        shingle_sets = build_shingle_sets(batch["text"], self._shingle_words)
        tile, label = to_numpy_columns(batch, "group", "label")
        run_starts, lengths = find_runs(tile, label)
        parent = np.repeat(run_starts, lengths).tolist()

        def find_root(row: int) -> int:
            while parent[row] != row:
                parent[row] = parent[parent[row]]
                row = parent[row]
            return row

        shared_shingles = SharedShingles(
            shingle_sets, parent_indices(find_runs(tile)[1])
        )
        for pairs in self._plausible_pairs(
            batch, sketch(shingle_sets), shingle_sets.sizes
        ):
            intersection = shared_shingles.count(pairs)
            union = shingle_sets.sizes[pairs].sum(axis=1) - intersection
            for pair in pairs[
                intersection * self._threshold.denominator
                >= union * self._threshold.numerator
            ].tolist():
                min_root, max_root = sorted(map(find_root, pair))
                parent[max_root] = min_root
        merged_starts = [
            start for start in run_starts.tolist() if find_root(start) != start
        ]
        return (
            label[merged_starts],
            label[[find_root(start) for start in merged_starts]],
        )

    def _plausible_pairs(
        self, batch: pa.RecordBatch, registers: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield row index pairs to verify. Per-bucket tiles emit a pair only for its first matching band."""
        tile, band, side, label = to_numpy_columns(
            batch, "group", "band", "side", "label"
        )
        band_keys = self._banding.keys(registers)
        rows = np.arange(len(batch))
        starts, lengths = find_runs(tile)
        pair_counts = np.repeat(starts + lengths, lengths) - rows - 1
        for chunk in slice_by_budget(pair_counts, PAIRS_PER_CHUNK):
            left = rows[chunk][parent_indices(pair_counts[chunk])]
            right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
            should_compare = (label[left] != label[right]) & (
                (side[left] != side[right]) | (side[left] == ONLY_BLOCK)
            )
            left = left[should_compare]
            right = right[should_compare]
            band_matches = band_keys[left] == band_keys[right]
            is_candidate = band_matches.any(axis=1) & (
                (band[left] == ANY_BAND) | (band[left] == band_matches.argmax(axis=1))
            )
            left = left[is_candidate]
            right = right[is_candidate]
            estimate, occupied = estimate_jaccard(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            yield np.column_stack((left, right))[
                may_reach_threshold(float(self._threshold), estimate, occupied)
            ]
