"""Pipeline from raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels` and `benchmark`.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from barlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from barlake.llm.mixing import apply_mix
from barlake.llm.near_duplicates import drop_near_duplicates
from barlake.llm.quality import fit_quality_model, filter_by_quality
from barlake.llm.queries import QUALITY_METADATA, SHARD_BYTES, load, training_mix
from barlake.llm.sharding import assign_shards
from barlake.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels and drop the documents it rejects."""
    return filter_by_quality(
        docs, fit_quality_model(docs, load(spark, sf_dir, "labels"), QUALITY_METADATA)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, split_benchmark_items(load(spark, sf_dir, "benchmark")))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, so each appears zero, one or two times."""
    return apply_mix(training_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to the shared directory and reading it back for the next."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
