"""Parse correction records, deduplicate restatements by symbol-day, and validate them against the gold table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from barlake.functions.parsing import parse_number, parse_timestamp
from barlake.functions.values import is_blank
from barlake.operators.lookup import LookupTable
from barlake.operators.merge import MergeMatch
from barlake.operators.screens import SCREEN_THRESHOLD, passes_screen, screen
from barlake.schemas import GOLD_SCHEMA, MOVE_COLUMN, SYMBOL_KEY, SYMBOL_DAY_KEY

PARSERS = {
    "timestamp": parse_timestamp,
    "max_range": parse_number,
    "volume_sum": parse_number,
    MOVE_COLUMN: parse_number,
}


def cast_corrections(records: DataFrame, count_unreadable: bool = False) -> DataFrame:
    """Cast the five gold columns from strings to the gold schema's types. Other columns pass through unchanged.

    Names are preserved, except that empty strings become null. Unparseable values also become null. If
    `count_unreadable` is set, an `unreadable` column counts each record's non-blank fields that failed to parse.
    """
    parsed = {name: parse(name) for name, parse in PARSERS.items()}
    if count_unreadable:
        parsed["unreadable"] = sum(
            (~is_blank(name) & parsed[name].isNull()).cast("int") for name in PARSERS
        )
    return records.withColumns({"name": nullif("name", lit("")), **parsed})


def has_symbol_day_key() -> Column:
    """Check that a parsed record has a non-null name and timestamp, which form the symbol-day join key."""
    return isnotnull("name") & isnotnull("timestamp")


def get_latest_restatements(
    restatements: DataFrame, keys: Sequence[str] = SYMBOL_DAY_KEY
) -> DataFrame:
    """Return the latest parsed restatement for each key, excluding records with a null name or timestamp."""
    value_columns = [name for name in restatements.columns if name not in keys]
    grouped = restatements.filter(has_symbol_day_key()).groupBy(*keys)
    return grouped.agg(
        max_by(struct(*value_columns), _arrival_order()).alias("last")
    ).select(*keys, "last.*")


def collapse_restatements(
    restatements: DataFrame, overwrite: Sequence[str] = (MOVE_COLUMN,)
) -> DataFrame:
    """Collapse parsed restatements to one row per symbol-day, so one upsert is equivalent to applying them in order.

    The `overwrite` columns come from the latest record. The rest come from the earliest, as only it can insert the row.
    """
    metrics = [name for name in GOLD_SCHEMA.names if name not in SYMBOL_DAY_KEY]
    aggs = (
        (max_by if name in overwrite else min_by)(name, _arrival_order()).alias(name)
        for name in metrics
    )
    return restatements.filter(has_symbol_day_key()).groupBy(*SYMBOL_DAY_KEY).agg(*aggs)


def preview_overwrites(gold: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every gold row that a merge keyed on symbol would overwrite, with its old and new move.

    Such a merge updates all days for a symbol. `named_day` is false for days that the correction did not target.
    """
    match = MergeMatch(
        gold, corrections, SYMBOL_KEY, overwrite=("timestamp", MOVE_COLUMN)
    )
    return match.pairs().select(
        *SYMBOL_DAY_KEY,
        col(MOVE_COLUMN).alias("old_move"),
        col(f"new_{MOVE_COLUMN}").alias("new_move"),
        coalesce(col("timestamp") == col("new_timestamp"), lit(False)).alias(
            "named_day"
        ),
    )


def find_conflicts(
    gold: DataFrame, corrections: DataFrame, keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Return the gold keys that match multiple corrections, which would cause a merge to fail.

    `distinct_moves` is 1 if the corrections agree; null and NaN each count as a distinct value.
    """
    has_null_move = bool_or(isnull(MOVE_COLUMN)).cast("long")
    duplicate_keys = (
        corrections.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("source_rows"),
            (count_distinct(MOVE_COLUMN) + has_null_move).alias("distinct_moves"),
        )
        .filter(col("source_rows") > 1)
    )
    gold_counts = gold.groupBy(*keys).agg(count("*").alias("gold_rows"))
    return duplicate_keys.join(gold_counts, list(keys)).select(
        *keys, "source_rows", "gold_rows", "distinct_moves"
    )


def preview_screen_impact(
    gold: DataFrame, restatements: DataFrame, threshold: float = SCREEN_THRESHOLD
) -> DataFrame:
    """Return the symbol-days that would have `entered` or `left` the screen after merging their latest restatement."""
    latest = get_latest_restatements(restatements).select(
        *SYMBOL_DAY_KEY, col(MOVE_COLUMN).alias("new_move"), "restatement_id"
    )
    would_pass = passes_screen(threshold, "new_move")
    return (
        LookupTable(latest, SYMBOL_DAY_KEY)
        .find_in(screen(gold, threshold))
        .filter(would_pass != col("found"))
        .select(
            *SYMBOL_DAY_KEY,
            when(would_pass, "entered").otherwise("left").alias("effect"),
            "new_move",
            "restatement_id",
        )
    )


def _arrival_order() -> Column:
    return struct("delivery", "restatement_id")
