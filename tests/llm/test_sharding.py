from pyspark.sql.functions import lit, xxhash64

from barlake.llm import queries
from barlake.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from tests.helpers import get_physical_plan, settings
from tests.llm.corpus import documents, collect_sorted_rows, with_clashing_columns


def reference_shard_assignments(docs_df, max_bytes):
    """Return each document's ID, shard prefix, shard bytes and oversized flag, splitting one hash bucket at a time."""
    hashed_rows = docs_df.select("doc_id", xxhash64("doc_id", "text"), "text").collect()
    pending_buckets = [
        (
            "",
            [
                (doc_id, f"{row_hash % 2**64:064b}", len((text or "").encode()))
                for doc_id, row_hash, text in hashed_rows
            ],
        )
    ]
    assignments = []
    while pending_buckets:
        prefix, rows = pending_buckets.pop()
        bucket_bytes = sum(row[2] for row in rows)
        if bucket_bytes <= max_bytes or len({row[1] for row in rows}) == 1:
            assignments += [
                (row[0], prefix, bucket_bytes, bucket_bytes > max_bytes) for row in rows
            ]
        else:
            pending_buckets += [
                (prefix + bit, [row for row in rows if row[1].startswith(prefix + bit)])
                for bit in "01"
            ]
    return sorted(assignments, key=repr)


def run_assign_shards(docs_df, max_bytes):
    return collect_sorted_rows(
        assign_shards(docs_df, max_bytes),
        "doc_id",
        "shard_prefix",
        "shard_bytes",
        "oversized",
    )


def test_query_matches_reference_without_python_udfs(spark, data_dir):
    result_df = queries.document_shards(spark, data_dir)
    expected = reference_shard_assignments(
        queries.load(spark, data_dir, "documents"), queries.SHARD_BYTES
    )
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "shard_prefix", "shard_bytes", "oversized"
        )
        == expected
    )
    executed_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in executed_plan
        for operator in ("Python", "Arrow", "Pandas", "Exchange hashpartitioning")
    )


def test_deep_splits_and_edge_case_rows_match_reference(spark, without_broadcasts):
    rows = [(i, "é" * (i % 50)) for i in range(1500)]
    rows += [
        (1, None),
        (None, None),
        (None, "a"),
        (2, "long" * 500_000),
        *[(3, "copy")] * 700,
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "shard_id", lit("stale")
    )
    assert run_assign_shards(docs_df, 100) == reference_shard_assignments(docs_df, 100)


def test_corpus_growth_only_splits_existing_shards(spark, data_dir):
    corpus_df = queries.load(spark, data_dir, "documents")
    old_prefixes, new_prefixes = (
        {row[0]: row[1] for row in run_assign_shards(df, 100_000)}
        for df in (corpus_df.limit(600), corpus_df)
    )
    assert all(
        new_prefixes[doc_id].startswith(prefix)
        for doc_id, prefix in old_prefixes.items()
    )
    assert len(set(new_prefixes.values())) > len(set(old_prefixes.values()))


def test_writes_all_rows_with_one_file_per_shard(spark, data_dir, tmp_path):
    corpus_df = queries.load(spark, data_dir, "documents")
    sharded_df = assign_shards(corpus_df, 500_000)
    assert sharded_df.columns == [*corpus_df.columns, *SHARD_COLUMNS]
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *corpus_df.columns
    ) == collect_sorted_rows(corpus_df)
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "shards").glob("shard_id=*")
    } == {1}


def test_handles_empty_input(spark):
    assert run_assign_shards(documents(spark, []), 100) == []


def test_avoids_text_shuffle_when_shard_lookup_exceeds_broadcast_threshold(spark):
    docs_df = spark.range(100_000).selectExpr("id AS doc_id", "string(id) AS text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            assign_shards(docs_df, max_bytes=2000)
        )
