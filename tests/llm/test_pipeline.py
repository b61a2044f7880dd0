import corpus_pipeline
from barlake.llm import queries
from barlake.llm.sharding import SHARD_COLUMNS
from tests.llm.corpus import collect_sorted_rows, with_clashing_columns


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    corpus_df, labels_df = (
        queries.load(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_rows = (
        corpus_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .head(2)
    )
    benchmark_text = queries.load(spark, data_dir, "benchmark").first().text
    clean_text, leak_prefix = (
        " ".join(reversed(row.text.split())) for row in high_quality_rows
    )
    # Synthetic cases: a clean text, its exact and near duplicates, spam, a benchmark leak, and an all-null row.
    texts = [
        clean_text,
        clean_text,
        clean_text + " More.",
        "SPAM!! " * 300,
        f"{leak_prefix} {benchmark_text}",
    ]
    synthetic_rows = [
        (-5 + i, text, "en", "src0", len(text)) for i, text in enumerate(texts)
    ] + [(None,) * 5]
    docs_df = with_clashing_columns(
        corpus_df.union(spark.createDataFrame(synthetic_rows, corpus_df.schema))
    )

    input_columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").dropna().collect()
        )

    assert [
        [doc_id for doc_id in ids if doc_id < 0] for ids in ids_by_stage.values()
    ] == [
        [-5, -4, -3, -1],
        [-5, -1],
        [-5],
        [-5, -5],
        [-5, -5],
    ]
    high_quality_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(labels_df.filter("quality = 1"), "doc_id")
    }
    assert len(
        high_quality_ids - set(ids_by_stage["quality_classifier"])
    ) <= 0.01 * len(high_quality_ids)
    assert ids_by_stage["sharding"] == ids_by_stage[
        "source_mixing"
    ] and docs_df.columns == [*input_columns, *SHARD_COLUMNS]


def test_handles_empty_inputs(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.load(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
