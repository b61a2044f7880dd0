"""Helpers for building small test corpora from synthetic words."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that collide with the operators' intermediate columns.
CLASHING_NAMES = [
    "id",
    "row",
    "size",
    "group",
    "label",
    "hash",
    "count",
    "bucket",
    "blob",
    "weight",
    "lot",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return words


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(create_map(lit("k"), lit(1)).alias(name) for name in CLASHING_NAMES)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )
