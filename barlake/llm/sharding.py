"""Partition documents into size-bounded shards with extendible hashing (Fagin et al., 1979), using the DataFrame API.

A bucket holds the rows whose hash starts with its prefix. Only buckets over the size limit split on the next bit, so
shards that still fit stay stable as the corpus grows. The *directory* maps each prefix at the maximum depth in use to
the bucket that covers it. When a few buckets split very deep, their entries point to a nested directory instead of
doubling the size of the whole directory.

A bucket ID is its prefix with a leading 1 bit: bucket 1 is the whole table, and bucket n splits into 2n and 2n + 1.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from barlake.llm.batches import column
from barlake.operators.lookup import LookupTable
from barlake.workspace import materialize, materialize_with_metrics

HASH_BITS = 60
# Maximum number of additional bits resolved per directory level, which bounds the entries under any one bucket.
DIRECTORY_BITS = 10
# Large enough to broadcast a 20-bit directory. Avoids shuffling text for up to a million shards (over 100 TB at 256 MiB each).
DIRECTORY_BROADCAST_BYTES = 64 << 20
SHARD_COLUMNS = ("n_bytes", "shard_id", "shard_prefix", "shard_bytes", "oversized")


def assign_shards(
    documents: DataFrame,
    max_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_bytes` (text size), `shard_id`, `shard_prefix` (a bit string), `shard_bytes` and `oversized` to each row.

    Rows are hashed by ID and text, either of which may be null. Rows with the same ID and text always share a shard.
    If they alone exceed `max_bytes`, as a single long text can, they get a dedicated shard flagged `oversized`. All
    other shards fit the limit. Existing columns with these five names are overwritten. Empty input yields no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = documents.select(
        shiftrightunsigned(
            xxhash64(column(id_column), column(text_column)), 64 - HASH_BITS
        )
        .bitwiseOR(1 << HASH_BITS)
        .alias("hash"),
        coalesce(octet_length(column(text_column)), lit(0))
        .cast("long")
        .alias("n_bytes"),
        struct(*map(column, documents.drop(*SHARD_COLUMNS).columns)).alias("row"),
    )
    assigned = hashed.withColumn(
        "shard", lit(None).cast("struct<id: long, bytes: long>")
    )
    for depth, directory in _build_directories(
        materialize(hashed.drop("row")), max_bytes
    ):
        joined = directory.join(
            assigned.withColumn("entry", _bucket_at_depth(depth)), "left"
        )
        assigned = joined.select(
            *hashed.columns, coalesce("shard", "bucket").alias("shard")
        )
    return assigned.select(
        "row.*",
        "n_bytes",
        col("shard.id").alias("shard_id"),
        substr(F.bin("shard.id"), lit(2)).alias("shard_prefix"),
        col("shard.bytes").alias("shard_bytes"),
        (col("shard.bytes") > max_bytes).alias("oversized"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, with one Parquet file per shard."""
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def _build_directories(
    row_sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, LookupTable]]:
    """Yield each directory's depth and its lookup from entry to leaf `bucket`, until every row is covered."""
    for start_depth in range(0, HASH_BITS, DIRECTORY_BITS):
        end_depth = start_depth + DIRECTORY_BITS
        is_leaf = ~col("splits")
        is_pending = col("splits") & (col("id") >= 1 << end_depth)
        buckets, metrics = materialize_with_metrics(
            _split_buckets(row_sizes, start_depth, end_depth, max_bytes),
            deepest=F.max(when(is_leaf, col("id"))),
            unfinished=count_if(is_pending),
        )
        if metrics["deepest"]:
            depth = metrics["deepest"].bit_length() - 1
            width = call_function(
                "shiftleft", lit(1).cast("long"), depth + 1 - length(F.bin("id"))
            )
            entry = explode(
                sequence(col("id") * width, (col("id") + 1) * width - 1)
            ).alias("entry")
            directory = buckets.filter(is_leaf).select(
                entry, struct("id", "bytes").alias("bucket")
            )
            yield depth, LookupTable(directory, ["entry"], DIRECTORY_BROADCAST_BYTES)
        if not metrics["unfinished"]:
            return
        pending = LookupTable(
            buckets.filter(is_pending).select(col("id").alias("entry")), ["entry"]
        )
        row_sizes = materialize(
            pending.join(
                row_sizes.withColumn("entry", _bucket_at_depth(end_depth)), "left_semi"
            ).drop("entry")
        )


def _split_buckets(
    row_sizes: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Return the `id`, `bytes` and `splits` flag of each bucket reachable by splitting between the two depths."""
    aggs = {"bytes": F.sum("bytes"), "least": F.min("least"), "most": F.max("most")}
    aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
    row_stats = row_sizes.selectExpr(
        "hash", "n_bytes AS bytes", "hash AS least", "hash AS most"
    )
    prefix_stats = row_stats.groupBy(_bucket_at_depth(end_depth).alias("cell")).agg(
        *aliased_aggs
    )
    ancestors = array(
        *(shiftright("cell", bits) for bits in range(end_depth - start_depth + 1))
    )
    buckets = (
        prefix_stats.withColumn("id", explode(ancestors))
        .groupBy("id")
        .agg(*aliased_aggs)
    )

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy(shiftright("id", 1))
    is_reachable = (col("id") == 1) | should_split(
        *(agg.over(sibling_window) for agg in aggs.values())
    )
    flagged = buckets.select(
        "id",
        "bytes",
        should_split(*map(col, aggs)).alias("splits"),
        is_reachable.alias("is_reached"),
    )
    return flagged.filter("is_reached").drop("is_reached")


def _bucket_at_depth(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)
