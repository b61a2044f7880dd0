"""Exact top-k BM25 search over a sharded inverted index.

Each input partition is indexed into bounded-size shards without a shuffle. Only document frequencies are aggregated
across shards, so every shard scores with global statistics and the per-shard top-k results merge exactly.

Block-max WAND prunes using each query's current k-th best score. A sample of partitions is searched first to give the
remaining tasks a high initial threshold, and every task raises its thresholds after each shard.
"""

from collections.abc import Iterator
from dataclasses import fields
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrays_zip,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    xxhash64,
)

from barlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from barlake.llm.batches import (
    Batches,
    select_id_and_text,
    to_list_array,
    map_partitions,
    map_pieces,
    to_numpy_columns,
    pieces,
)
from barlake.llm.inverted_index import BlockMaxIndex, Bm25, Postings
from barlake.llm.words import TokenHashes, split_terms
from barlake.workspace import materialize, materialize_with_metrics

SHARD_TERMS = 1_500_000
# Every Nth index partition is searched first to seed the pruning thresholds.
SHARD_SAMPLE_STRIDE = 16
# Queries are sent to tasks in blocks of about this many terms and results, at 24 bytes each.
QUERY_BLOCK_ENTRIES = 1_000_000
# Round scores before ranking so that identical texts tie regardless of each shard's summation order.
SCORE_DECIMALS = 6

MATCH_SCHEMA = "query_id long, doc_id long, score double"
SHARD_SCHEMA = (
    "ids array<long>, terms array<long>, counts array<int>, documents array<int>, frequencies array<int>, "
    "lengths array<int>"
)


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Build an inverted index with one row per shard of about `shard_terms` terms.

    Terms are lowercased runs of letters and digits. Rows with a null id are dropped; all others are indexed, including
    duplicate and empty texts. Indexes store no global statistics, so the union of two indexes is a valid index.
    """
    texts = select_id_and_text(documents, id_column, text_column).filter(
        "id IS NOT NULL"
    )
    return map_partitions(
        texts, partial(_build_shards, shard_terms=shard_terms), SHARD_SCHEMA
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_entries: int = QUERY_BLOCK_ENTRIES,
) -> DataFrame:
    """Return the top `k` documents per query, using all of its distinct terms: `query_id`, `rank`, `doc_id`, `score`.

    Ties are broken by ascending id. Only documents that share a term match, so a query may return fewer than `k` rows.
    Empty queries and those with a null id return none. Query rows that share an id are merged into a single query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shard_length = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, terms: acc + terms
    )
    index, totals = materialize_with_metrics(
        index, documents=F.sum(size("ids")), terms=F.sum(shard_length)
    )
    bm25 = Bm25(totals["documents"] or 0, totals["terms"] or 0)
    terms, num_blocks = _prepare_query_terms(
        index, select_id_and_text(queries, id_column, text_column), k, block_entries
    )

    is_sampled = spark_partition_id() % SHARD_SAMPLE_STRIDE == 0
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")

    def keep_top_k(matches: DataFrame) -> DataFrame:
        ranked = matches.select(
            "query_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        return materialize(ranked.filter(col("rank") <= k))

    results = []
    for block in range(num_blocks):
        block_terms = (
            terms.filter(pmod(xxhash64("id"), lit(num_blocks)) == block)
            .toArrow()
            .sort_by("id")
        )
        ids, term_hashes, doc_frequencies = to_numpy_columns(
            block_terms, "id", "term", "holders"
        )
        search = partial(
            _search_shards,
            ids=ids,
            terms=term_hashes,
            idf=bm25.idf(doc_frequencies),
            bm25=bm25,
            k=k,
        )
        sample_matches = keep_top_k(
            map_partitions(
                index.filter(is_sampled), partial(search, to_beat={}), MATCH_SCHEMA
            )
        )
        thresholds = dict(
            sample_matches.filter(col("rank") == k)
            .select("query_id", "score")
            .collect()
        )
        remaining_matches = map_partitions(
            index.filter(~is_sampled), partial(search, to_beat=thresholds), MATCH_SCHEMA
        )
        results.append(keep_top_k(remaining_matches.union(sample_matches.drop("rank"))))
    return reduce(DataFrame.union, results)


def _prepare_query_terms(
    index: DataFrame, queries: DataFrame, k: int, block_entries: int
) -> tuple[DataFrame, int]:
    """Return each query's terms with their document frequencies, and the number of query blocks required."""
    shard_frequencies = index.select(inline(arrays_zip("terms", "counts")))
    doc_frequencies = shard_frequencies.groupBy(col("terms").alias("term")).agg(
        F.sum("counts").alias("holders")
    )
    query_terms, metrics = materialize_with_metrics(
        map_pieces(
            queries.filter("id IS NOT NULL"), _explode_terms, "id long, term long"
        ).distinct(),
        entries=count("*") + k * approx_count_distinct("id"),
    )
    matched_frequencies = materialize(
        doc_frequencies.join(query_terms.select("term").distinct(), "term", "left_semi")
    )
    return (
        materialize(query_terms.join(matched_frequencies, "term")),
        metrics["entries"] // block_entries + 1,
    )


def _explode_terms(batch: pa.RecordBatch) -> tuple:
    terms = split_terms(batch["text"])
    return batch["id"].take(parent_indices(terms.counts)), terms.hashes.view(np.int64)


def _build_shards(batches: Batches, shard_terms: int) -> Iterator[list]:
    buffer, buffer_size = [], 0
    for chunk in pieces(batches, max_bytes=min(shard_terms, 1 << 19)):
        terms = split_terms(chunk["text"])
        buffer.append((chunk["id"].to_numpy().copy(), terms.counts, terms.hashes))
        buffer_size += len(terms.hashes) + len(chunk)
        if buffer_size >= shard_terms:
            yield _build_shard(*map(np.concatenate, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_shard(*map(np.concatenate, zip(*buffer)))


def _build_shard(ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray) -> list:
    # Documents of similar length have similar impact scores, so sorting by length keeps the block-max bounds tight.
    order = np.argsort(lengths, kind="stable")
    tokens = TokenHashes(
        terms[concat_ranges(counts_to_offsets(lengths)[order], lengths[order])],
        counts_to_offsets(lengths[order]),
    )
    return [
        to_list_array(values, [0, len(values)])
        for values in (ids[order], *vars(Postings.of(tokens)).values())
    ]


def _search_shards(
    batches: Batches,
    ids: np.ndarray,
    terms: np.ndarray,
    idf: np.ndarray,
    bm25: Bm25,
    k: int,
    to_beat: dict,
) -> Iterator[tuple]:
    query_starts, query_lengths = find_runs(ids)
    query_indices = parent_indices(query_lengths)
    kth_scores = np.array(
        [to_beat.get(query_id, 0.0) for query_id in ids[query_starts].tolist()]
    )
    vocabulary, first_indices, term_indices = np.unique(
        terms, return_index=True, return_inverse=True
    )
    top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for shard in pieces(batches, max_bytes=0):
        postings = Postings(
            *(shard[field.name].flatten().to_numpy() for field in fields(Postings))
        )
        matched_terms, matched_lists = postings.find(vocabulary)
        term_to_list = np.full(len(vocabulary), -1)
        list_idf = np.zeros(len(postings.terms))
        term_to_list[matched_terms], list_idf[matched_lists] = (
            matched_lists,
            idf[first_indices[matched_terms]],
        )
        index = BlockMaxIndex(
            postings, np.repeat(list_idf, postings.counts) * bm25.saturation(postings)
        )
        doc_ids = shard["ids"].flatten().to_numpy()
        matched_indices = np.flatnonzero(term_to_list[term_indices] >= 0)
        posting_lists = term_to_list[term_indices[matched_indices]]
        thresholds = np.maximum(
            kth_scores - 10.0**-SCORE_DECIMALS, np.finfo(float).tiny
        )
        matches = [
            _select_top_k(query, doc_ids[document], score.round(SCORE_DECIMALS), k)
            for query, document, score in index.search(
                query_indices[matched_indices], posting_lists, thresholds
            )
        ]
        top_k = query, _, score = _select_top_k(
            *map(np.concatenate, zip(top_k, *matches)), k
        )
        starts, counts = find_runs(query)
        kth_indices = starts[counts == k] + k - 1
        kth_scores[query[kth_indices]] = np.maximum(
            kth_scores[query[kth_indices]], score[kth_indices]
        )
    yield ids[query_starts[top_k[0]]], *top_k[1:]


def _select_top_k(
    query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Return the top `k` matches per query, ordered by descending score and then by id."""
    order = np.argsort(query_indices, kind="stable")
    starts, counts = find_runs(query_indices[order])
    # Selecting the k-th score is much cheaper than sorting all matches of a query that has no threshold yet.
    min_scores = np.zeros(len(starts))
    for large_group in np.flatnonzero(counts > 8 * k):
        min_scores[large_group] = np.partition(
            scores[order[starts[large_group] :][: counts[large_group]]], -k
        )[-k]
    order = order[scores[order] >= np.repeat(min_scores, counts)]
    order = order[np.lexsort((ids[order], -scores[order], query_indices[order]))]
    starts, counts = find_runs(query_indices[order])
    top_indices = order[concat_ranges(starts, np.minimum(counts, k))]
    return query_indices[top_indices], ids[top_indices], scores[top_indices]
