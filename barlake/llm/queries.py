"""Named queries over the corpus tables in a data directory. Each applies one operator to a whole table.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id,
text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from barlake.llm.decontamination import find_leaks, split_benchmark_items
from barlake.llm.language import fit_language_model, identify_languages
from barlake.llm.mixing import MIX_COLUMNS, assign_cyclic_weights, plan_mix
from barlake.llm.near_duplicates import group_near_duplicates
from barlake.llm.quality import fit_quality_model
from barlake.llm.repeats import remove_repeated_passages
from barlake.llm.search import build_index, search_top_k
from barlake.llm.secret_scan import BASE_RULES, scan_for_secrets
from barlake.llm.sharding import SHARD_COLUMNS, assign_shards
from barlake.llm.site_style import extract_main_text
from barlake.sources.catalog import table_path
from barlake.workspace import new_scratch_path

# Small enough for a data loader to hold many shards in memory while it shuffles.
SHARD_BYTES = 16 << 20
QUALITY_METADATA = ("n_chars",)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a row is in the test split: one third of `doc_id` values, excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights of 3, 1 and 2, a budget of 150% of all words, and at most two epochs."""
    return plan_mix(
        documents, assign_cyclic_weights(documents, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and cosine similarity. `rejected` flags low-confidence predictions."""
    documents = load(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    predicted_language = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out, predicted_language, "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return group_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 16 MiB of text."""
    return assign_shards(load(spark, data_dir, "documents"), SHARD_BYTES).select(
        "doc_id", *SHARD_COLUMNS
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, returning word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose id is divisible by 100."""
    documents = load(spark, data_dir, "documents")
    return search_top_k(
        build_index(documents), documents.filter("doc_id % 100 = 0"), k=10
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model fitted on the training split."""
    documents = load(spark, data_dir, "documents")
    model = fit_quality_model(
        documents,
        load(spark, data_dir, "labels").filter(~is_held_out()),
        QUALITY_METADATA,
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score(documents).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with its question and answer overlap."""
    return find_leaks(
        load(spark, data_dir, "documents"),
        split_benchmark_items(load(spark, data_dir, "benchmark")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return training_mix(load(spark, data_dir, "documents")).select(
        "document.doc_id", *MIX_COLUMNS, "document.source"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash of the base rules' findings.

    Each call uses a new ledger. An assignment's span runs from its name to the end of its value.
    """
    scanned = scan_for_secrets(
        load(spark, data_dir, "documents"), new_scratch_path(spark, "secret-ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
