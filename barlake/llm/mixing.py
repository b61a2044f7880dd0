"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight, with each source capped at `max_epochs` epochs. Any excess is
redistributed among the other sources until none exceeds its cap.

A source sampled for 1.4 epochs contributes every document once, plus a second copy of those with the lowest sample keys
(seeded hashes, in the `lot` column), up to 40 percent of its words. The key threshold is found by iteratively refining a
histogram, so no source is ever sorted or collected, and the texts are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barlake.llm.batches import column
from barlake.llm.words import WORD_PATTERN
from barlake.operators.lookup import LookupTable
from barlake.operators.ordering import add_global_row_number
from barlake.workspace import materialize, materialize_with_metrics

SAMPLE_KEY_BITS = 60
# Bits of the sampling threshold resolved per histogram pass, giving at most 4096 bins per source.
HISTOGRAM_BITS = 12
MIX_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order and nulls last."""
    sources = documents.select(column(source_column).alias("source")).distinct()
    numbered = add_global_row_number(
        sources.withColumn("is_null", isnull("source")), ["is_null", "source"], "number"
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row as a `document` struct with word counts (`size`, `source_size`, `target`, `taken`) and `copies`.

    `weights` has `source` and `weight` columns. The mix targets `budget` times the total word count, subject to the
    caps. Documents are never split, so a source misses its target by at most half a document, and no document gets more
    than ceil(`max_epochs`) copies. The plan is deterministic for a given seed and input, regardless of row order.

    Null is treated as a regular source. Sources with no positive weight or no words are not sampled. If a source has
    multiple weights, the maximum is used. Rows with the same id and text are sampled together, as one document. Empty
    input gives an empty plan.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    sample_hash = xxhash64(
        lit(seed).cast("long"), column(id_column), column(text_column)
    )
    rows = documents.select(
        column(source_column).alias("source"),
        coalesce(regexp_count(column(text_column), lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        shiftrightunsigned(sample_hash, 64 - SAMPLE_KEY_BITS).alias("lot"),
        struct("*").alias("document"),
    )
    sizes = materialize(rows.drop("document"))
    sources = sizes.unionByName(
        weights.select("source", col("weight").cast("double")), allowMissingColumns=True
    )
    sources = sources.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )
    targets = _allocate_budget(
        sources.filter("source_size IS NOT NULL"), budget, max_epochs
    )

    quotas = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    remainders = quotas.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("wanted")
    )
    quotas = _compute_sampling_thresholds(sizes, remainders.filter("wanted > 0")).join(
        quotas, "left"
    )
    copies = col("epochs") + when(col("lot") < col("lot_limit"), 1).otherwise(0)
    plan = (
        LookupTable(quotas, ["source"])
        .join(rows)
        .withColumns({"taken": copies * col("size"), "copies": copies})
    )
    return plan.select("document", *MIX_COLUMNS)


def apply_mix(plan: DataFrame) -> DataFrame:
    """Return the plan's documents, each repeated `copies` times."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return plan.withColumn("copies", repeats).select("document.*")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a shared scale factor, limited to its cap."""
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        num_capped, capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                count_if(is_capped),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            )
            .first()
        )
        if num_capped == prev_num_capped or not uncapped_weight:
            target = when(weight > 0, least(cap, weight * scale)).otherwise(0.0)
            return sources.select("source", "source_size", target.alias("target"))
        scale = max(
            scale, (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_sampling_thresholds(
    sizes: DataFrame, remainders: DataFrame
) -> LookupTable:
    """Find each source's exclusive key threshold (`lot_limit`) that brings its sampled word count closest to `wanted`."""
    pending = LookupTable(
        remainders.withColumn("prefix", lit(0).cast("long")), ["source", "prefix"]
    )
    thresholds = pending.entries.select(
        "source", col("prefix").alias("lot_limit")
    ).limit(0)
    prefix_window = Window.partitionBy("source").orderBy("prefix")
    for resolved_bits in range(0, SAMPLE_KEY_BITS, HISTOGRAM_BITS):
        if not len(pending):
            break
        candidates = pending.join(
            sizes.withColumn("prefix", _sample_key_prefix(resolved_bits))
        )
        bins = candidates.groupBy(
            "source",
            "wanted",
            _sample_key_prefix(resolved_bits + HISTOGRAM_BITS).alias("prefix"),
        ).agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("lot"),
            (F.min("lot") == F.max("lot")).alias("is_one_lot"),
        )
        remaining_words = col("wanted") - (
            F.sum("words").over(prefix_window) - col("words")
        )
        boundary_bins = materialize(
            bins.withColumn("wanted", remaining_words).filter(
                "wanted > 0 AND wanted <= words"
            )
        )
        include_boundary = (2 * col("wanted") >= col("words")).cast("long")
        thresholds = thresholds.union(
            boundary_bins.filter("is_one_lot").select(
                "source", col("lot") + include_boundary
            )
        )
        pending = LookupTable(
            boundary_bins.filter("NOT is_one_lot").select("source", "wanted", "prefix"),
            pending.keys,
        )
    return LookupTable(thresholds, ["source"])


def _sample_key_prefix(bits: int) -> Column:
    return shiftright("lot", SAMPLE_KEY_BITS - bits)
