"""Correction jobs for the gold table. Each atomically commits one new version and leaves earlier versions readable."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from barlake.functions.dates import utc_midnight
from barlake.operators.corrections import (
    get_latest_restatements,
    has_symbol_day_key,
    cast_corrections,
)
from barlake.operators.daily import aggregate_days
from barlake.operators.lateness import find_late_symbol_days
from barlake.operators.lookup import LookupTable
from barlake.operators.merge import (
    MergeMatch,
    delete,
    build_replacement_changes,
    replace,
)
from barlake.operators.repair import repair_bars
from barlake.operators.screens import BIG_MOVE_LIMIT, is_big_move
from barlake.operators.versions import DELETE, MERGE
from barlake.schemas import MOVE_COLUMN, SYMBOL_KEY, SYMBOL_DAY_KEY
from barlake.sources.commits import Commit, StreamBatch
from barlake.sources.versioned import VersionedTable
from barlake.workspace import materialize

# Writer ID under which gold's commit history records the last delivery processed for late-arriving bars.
LATE_BAR_WRITER_ID = "late-bar-settlement"

SYMBOL_DAY_MERGE_KEYS = ", ".join(SYMBOL_DAY_KEY)


class AmbiguousMatchError(ValueError):
    """Raised when multiple corrections match the same gold rows."""


class MergeResult(NamedTuple):
    """The commit produced by a merge and the source rows it rejected."""

    commit: Commit
    refused: DataFrame


def delete_where(gold: VersionedTable, condition: str) -> Commit:
    """Delete the rows matching a SQL condition. Rows where it evaluates to null are kept."""
    return gold.correct(
        DELETE, lambda target_df: delete(target_df, expr(condition)), condition
    )


def delete_big_moves(gold: VersionedTable, limit: float = BIG_MOVE_LIMIT) -> Commit:
    """Delete the rows whose price move is NaN or exceeds `limit` in absolute value. Rows with a null move are kept."""
    return gold.correct(
        DELETE,
        lambda target_df: delete(target_df, is_big_move(limit)),
        f"abs({MOVE_COLUMN}) > {limit:g}",
    )


def merge_corrections(
    gold: VersionedTable,
    source_df: DataFrame,
    keys: Sequence[str] = SYMBOL_KEY,
    strict: bool = False,
    overwrite: Sequence[str] = (MOVE_COLUMN,),
) -> MergeResult:
    """Upsert corrections into gold on `keys`, updating only the `overwrite` columns of matched rows.

    Matching on symbol alone updates every day for that symbol. Multiple corrections matching the same rows are
    rejected or, with `strict`, raise `AmbiguousMatchError` before anything is committed.
    """
    corrections_df, ambiguous_df = cast_corrections(source_df), None

    def build_changes(target_df: DataFrame) -> DataFrame:
        nonlocal ambiguous_df
        match = MergeMatch(target_df, corrections_df, keys, overwrite)
        ambiguous_df = match.ambiguous()
        if strict and (ambiguous_key := ambiguous_df.select(*keys).first()):
            raise AmbiguousMatchError(
                f"several corrections match the gold rows with {ambiguous_key.asDict()}"
            )
        return match.upsert()

    commit = gold.correct(
        MERGE, build_changes, ", ".join(keys), near=corrections_df.select(*keys)
    )
    return MergeResult(commit, ambiguous_df)


def merge_restatements(
    gold: VersionedTable,
    source_df: DataFrame,
    keys: Sequence[str] = SYMBOL_DAY_KEY,
    overwrite: Sequence[str] = (MOVE_COLUMN,),
) -> MergeResult:
    """Upsert the latest restatement per key, updating `overwrite` columns. Rejects records without a symbol-day key."""
    restatements_df = cast_corrections(
        source_df.select("*", struct("*").alias("record"))
    )
    latest_df = materialize(
        get_latest_restatements(restatements_df.drop("record"), keys)
    )
    commit = gold.correct(
        MERGE,
        lambda target_df: MergeMatch(target_df, latest_df, keys, overwrite).upsert(),
        ", ".join(keys),
        near=latest_df.select(*keys),
    )
    return MergeResult(
        commit, restatements_df.filter(~has_symbol_day_key()).select("record.*")
    )


def insert_missing(
    gold: VersionedTable, source_df: DataFrame, keys: Sequence[str] = SYMBOL_DAY_KEY
) -> Commit:
    """Insert the corrections whose key is not in gold, leaving existing rows unchanged."""
    corrections_df = cast_corrections(source_df)
    return gold.correct(
        MERGE,
        lambda target_df: MergeMatch(target_df, corrections_df, keys).insert(),
        ", ".join(keys),
        near=corrections_df.select(*keys),
    )


def upsert_late_bars(gold: VersionedTable, silver_df: DataFrame) -> Commit | None:
    """Recompute and upsert the symbol-days for which the stream dropped late-arriving silver bars.

    `silver_df` must hold all of silver with an increasing `delivery` number, and the daily aggregation must have caught
    up with it. Each delivery is processed once, and nothing is committed if there are no new late bars. Rows are
    recomputed from `silver_df` alone, so they overwrite other corrections to the same symbol-days.
    """
    late_keys = LookupTable(
        find_late_symbol_days(silver_df, gold.last_batches().get(LATE_BAR_WRITER_ID)),
        ["name", "date"],
    )
    if not len(late_keys):
        return None
    batch = StreamBatch(
        LATE_BAR_WRITER_ID, late_keys.entries.agg(F.max("last_delivery")).first()[0]
    )
    return _upsert_symbol_days(
        gold, aggregate_days(late_keys.join(silver_df, "left_semi")), batch
    )


def backfill(gold: VersionedTable, bronze_df: DataFrame) -> Commit:
    """Recompute gold rows from bronze bars and upsert them by symbol and day.

    Bars with a null name or date are dropped, because a later run could never match and replace their rows.
    """
    return _upsert_symbol_days(
        gold, aggregate_days(repair_bars(bronze_df.dropna(subset=["name", "date"])))
    )


def delete_bars(
    silver: VersionedTable, gold: VersionedTable, condition: Column | str
) -> LookupTable:
    """Delete the silver bars matching a condition, and recompute or delete the affected gold rows.

    Returns `bars_removed` for each affected symbol-day. The condition must depend only on the bar itself. Gold is
    committed first, so rerunning the job recovers from a failure between the two commits.
    """
    condition_sql = condition if isinstance(condition, str) else None
    should_delete = (expr(condition) if condition_sql else condition).eqNullSafe(True)
    delete_counts = LookupTable(
        silver.read().filter(should_delete).groupBy("name", "date").count(),
        ["name", "date"],
    )
    recomputed_df = aggregate_days(
        delete_counts.join(
            silver.read(near=delete_counts.entries).filter(~should_delete), "left_semi"
        )
    )
    affected_df = delete_counts.entries.select(
        "name",
        utc_midnight("date").alias("timestamp"),
        col("count").alias("bars_removed"),
    )
    affected_days = LookupTable(affected_df, SYMBOL_DAY_KEY)
    gold.correct(
        MERGE,
        lambda df: build_replacement_changes(
            affected_days.join(df, "left_semi"), recomputed_df
        ),
        SYMBOL_DAY_MERGE_KEYS,
        near=affected_df,
    )
    silver.correct(
        DELETE,
        lambda df: delete(df, should_delete),
        condition_sql,
        near=delete_counts.entries,
    )
    return affected_days


def _upsert_symbol_days(
    gold: VersionedTable, daily_df: DataFrame, batch: StreamBatch | None = None
) -> Commit | None:
    updates = LookupTable(daily_df, SYMBOL_DAY_KEY)
    return gold.correct(
        MERGE,
        lambda target_df: replace(target_df, updates),
        SYMBOL_DAY_MERGE_KEYS,
        batch,
        near=updates.entries,
    )
