"""Deletes, merges and backfills of gold, and the checks to run before them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from barlake.jobs import maintenance
from barlake.jobs.time_travel import audit_versions
from barlake.operators.corrections import (
    find_conflicts,
    preview_overwrites,
    preview_screen_impact,
    cast_corrections,
)
from barlake.operators.daily import aggregate_days
from barlake.operators.quality import violates_any_rule
from barlake.operators.screens import (
    BIG_MOVE_LIMIT,
    THRESHOLD_AFTER_DELETE,
    mark_screen,
)
from barlake.operators.versions import DELETED, KEPT, UPDATED
from barlake.plans import shared_sql as sql
from barlake.plans.inputs import corrections_from_csv, create_gold_table
from barlake.reporting import report
from barlake.schemas import (
    GOLD_SCHEMA,
    MOVE_COLUMN,
    SILVER_SCHEMA,
    SYMBOL_KEY,
    SYMBOL_DAY_KEY,
)
from barlake.sources.catalog import load
from barlake.sources.csv_files import read_bars, write_lines
from barlake.sources.versioned import VersionedTable
from barlake.workspace import new_scratch_path

LAST_RESTATEMENTS = f"""(
    FROM {sql.typed("restatements")}
    WHERE name IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, timestamp ORDER BY delivery DESC, restatement_id DESC) = 1
)"""


def corrections_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the correction file's string columns to the gold schema, counting unparseable values per record."""
    return cast_corrections(
        corrections_from_csv(spark, data_dir), count_unreadable=True
    )


CORRECTIONS_LOAD_SQL = f"""
WITH records AS (SELECT *, [timestamp, max_range, volume_sum, delta_total_percents] AS texts FROM corrections)
SELECT {sql.GOLD_COLUMNS},
       (len(list_filter(texts, lambda t: trim(t, ' ') <> ''))
        - list_count([epoch(timestamp), max_range, volume_sum, delta_total_percents]))::INT AS unreadable
FROM {sql.typed("records")}
"""


def gold_delete_big_moves(
    spark: SparkSession,
    data_dir: str,
    limit: float = BIG_MOVE_LIMIT,
    threshold: float = THRESHOLD_AFTER_DELETE,
) -> DataFrame:
    """Delete moves beyond `limit` from the gold table; return the remaining rows, flagged at a lower screen threshold."""
    gold = create_gold_table(spark, data_dir)
    maintenance.delete_big_moves(gold, limit)
    return mark_screen(gold.read(), threshold)


GOLD_DELETE_BIG_MOVES_SQL = f"""
SELECT *, coalesce(delta_total_percents > 1.7, false) AS on_screen FROM {sql.exclude_big_moves(sql.GOLD_DAYS)}
"""


def gold_upsert_by_symbol(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = SYMBOL_KEY,
    strict: bool = False,
) -> DataFrame:
    """Upsert the correction file into the gold table by symbol; return the table with a 2 percent screen flag."""
    gold = create_gold_table(spark, data_dir)
    merge_result = maintenance.merge_corrections(
        gold, corrections_from_csv(spark, data_dir), keys, strict
    )
    report(
        "Ambiguous corrections",
        merge_result.refused,
        new_scratch_path(spark, "ambiguous"),
    )
    return mark_screen(gold.read())


GOLD_UPSERT_BY_SYMBOL_SQL = f"SELECT *, {sql.ON_SCREEN} AS on_screen FROM {sql.merge_corrections_by_symbol(sql.GOLD_DAYS)}"


def gold_upsert_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restatements into the gold table by symbol and day; return the table with each row's merge action."""
    return gold_upsert_chosen_columns(spark, data_dir, overwrite=[MOVE_COLUMN])


def _restated_gold_sql(*overwrite: str) -> str:
    return f"""
WITH gold AS {sql.GOLD_DAYS}, source AS {LAST_RESTATEMENTS}
SELECT *, 'kept' AS action FROM gold ANTI JOIN source USING (name, timestamp)
UNION ALL
SELECT gold.* REPLACE ({", ".join(f"source.{name} AS {name}" for name in overwrite)}), 'updated'
FROM gold JOIN source USING (name, timestamp)
UNION ALL
SELECT {sql.GOLD_COLUMNS}, 'inserted' FROM source ANTI JOIN gold USING (name, timestamp)
"""


GOLD_UPSERT_BY_DAY_SQL = _restated_gold_sql(MOVE_COLUMN)


def gold_upsert_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = SYMBOL_DAY_KEY,
    overwrite: Sequence[str] = ("max_range", "volume_sum"),
) -> DataFrame:
    """Upsert restatements into the gold table, updating the `overwrite` columns; return it with each row's action."""
    gold = create_gold_table(spark, data_dir)
    merge_result = maintenance.merge_restatements(
        gold, load(spark, data_dir, "restatements"), keys, overwrite
    )
    report(
        "Restatements without a name or a timestamp",
        merge_result.refused,
        new_scratch_path(spark, "set-aside"),
    )
    return gold.read_with_actions(merge_result.commit.version)


GOLD_UPSERT_CHOSEN_COLUMNS_SQL = _restated_gold_sql("max_range", "volume_sum")


def silver_delete_cascade(
    spark: SparkSession, data_dir: str, condition: str | None = None
) -> DataFrame:
    """Delete the silver bars that match a SQL condition (default: any rule violation) and cascade the delete to gold.

    Returns every symbol-day originally in gold, with its post-delete values, removed bar count and action.
    """
    silver = VersionedTable(spark, new_scratch_path(spark, "silver"), SILVER_SCHEMA)
    silver.append(load(spark, data_dir, "silver_bars").drop("delivery"))
    gold = VersionedTable(spark, new_scratch_path(spark, "gold"))
    gold.append(aggregate_days(silver.read()))
    affected = maintenance.delete_bars(
        silver, gold, violates_any_rule() if condition is None else condition
    )

    combined = (
        gold.read()
        .withColumn("remains", lit(True))
        .unionByName(affected.entries, allowMissingColumns=True)
    )
    symbol_days = combined.groupBy(*SYMBOL_DAY_KEY).agg(
        *(F.max(name).alias(name) for name in combined.drop(*SYMBOL_DAY_KEY).columns)
    )
    action = (
        when(isnull("bars_removed"), KEPT)
        .when(col("remains"), UPDATED)
        .otherwise(DELETED)
    )
    return (
        symbol_days.withColumn("action", action)
        .fillna(0, "bars_removed")
        .drop("remains")
    )


SILVER_DELETE_CASCADE_SQL = """
SELECT name, date::TIMESTAMP AS timestamp,
       max(high - low) FILTER (sound) AS max_range, sum(volume) FILTER (sound) AS volume_sum,
       sum((open - close) / open * 100) FILTER (sound) AS delta_total_percents,
       count(*) FILTER (NOT sound) AS bars_removed,
       CASE WHEN bool_and(sound) THEN 'kept' WHEN bool_or(sound) THEN 'updated' ELSE 'deleted' END AS action
FROM (
    SELECT *, (
        name IS NOT NULL AND date IS NOT NULL AND isfinite(high) AND isfinite(volume) AND low > 0 AND volume >= 0
        AND open BETWEEN low AND high AND close BETWEEN low AND high
    ) IS TRUE AS sound
    FROM silver_bars
)
GROUP BY name, date
"""


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the corrections for symbol-days missing from the gold table; return the inserted rows."""
    gold = create_gold_table(spark, data_dir)
    commit = maintenance.insert_missing(gold, load(spark, data_dir, "corrections"))
    return gold.changes(after=commit.read_version).select(GOLD_SCHEMA.names)


MERGE_INSERT_ONLY_SQL = f"SELECT * FROM {sql.typed('corrections')} ANTI JOIN {sql.GOLD_DAYS} USING (name, timestamp)"


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold table from the CSV archive; return the table with the rebuilt rows flagged."""
    archive_path = new_scratch_path(spark, "archive")
    gold = create_gold_table(spark, data_dir)
    write_lines(load(spark, data_dir, "history_lines"), archive_path)
    commit = maintenance.backfill(gold, read_bars(spark, archive_path))
    return (
        gold.read_with_actions(commit.version)
        .withColumn("rebuilt", col("action") != KEPT)
        .drop("action")
    )


HISTORY_BACKFILL_SQL = f"""
WITH fresh AS (
    FROM {sql.aggregate_daily(sql.repaired(sql.parse_bars("history_lines")))}
    WHERE name IS NOT NULL AND timestamp IS NOT NULL
)
SELECT *, false AS rebuilt FROM {sql.GOLD_DAYS} ANTI JOIN fresh USING (name, timestamp)
UNION ALL SELECT *, true FROM fresh
"""


def gold_maintenance_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, a delete and a merge on one gold table, then audit all three versions using time travel."""
    gold = create_gold_table(spark, data_dir)
    maintenance.delete_big_moves(gold)
    maintenance.merge_corrections(gold, corrections_from_csv(spark, data_dir))
    return audit_versions(gold, range(3)).select(
        "version",
        "operation",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
        "table_rows",
        "screen_rows",
    )


GOLD_MAINTENANCE_VERSIONS_SQL = f"""
WITH loaded AS {sql.GOLD_DAYS}, pruned AS {sql.exclude_big_moves("loaded")},
merged AS {sql.merge_corrections_by_symbol("(FROM pruned)")},
single AS (SELECT name FROM corrections WHERE name <> '' GROUP BY name HAVING count(*) = 1),
overwritten AS (FROM pruned SEMI JOIN single USING (name))
SELECT 0::BIGINT AS version, 'WRITE' AS operation, count(*) AS rows_inserted, 0 AS rows_updated, 0 AS rows_deleted,
       count(*) AS table_rows, count(*) FILTER ({sql.ON_SCREEN}) AS screen_rows
FROM loaded
UNION ALL
SELECT 1, 'DELETE', 0, 0, (SELECT count(*) FROM loaded) - count(*), count(*), count(*) FILTER ({sql.ON_SCREEN})
FROM pruned
UNION ALL
SELECT 2, 'MERGE', count(*) - (SELECT count(*) FROM pruned), (SELECT count(*) FROM overwritten), 0,
       count(*), count(*) FILTER ({sql.ON_SCREEN})
FROM merged
"""


def merge_update_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gold rows that a merge by symbol would overwrite, including days the correction does not specify."""
    corrections = cast_corrections(load(spark, data_dir, "corrections"))
    return preview_overwrites(load(spark, data_dir, "gold_days"), corrections)


MERGE_UPDATE_PREVIEW_SQL = f"""
SELECT name, gold.timestamp, gold.delta_total_percents AS old_move, source.delta_total_percents AS new_move,
       coalesce(gold.timestamp = source.timestamp, false) AS named_day
FROM {sql.GOLD_DAYS} AS gold
JOIN (FROM {sql.typed("corrections")} QUALIFY count(*) OVER (PARTITION BY name) = 1) AS source USING (name)
"""


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols for which multiple correction rows match gold, making the merge ambiguous."""
    return find_conflicts(
        load(spark, data_dir, "gold_days"),
        cast_corrections(load(spark, data_dir, "corrections")),
    )


MERGE_CONFLICTS_SQL = f"""
SELECT name, sum(copies)::BIGINT AS source_rows, gold_rows, count(*) AS distinct_moves
FROM (SELECT name, count(*) AS copies FROM {sql.typed("corrections")} GROUP BY name, delta_total_percents)
JOIN (SELECT name, count(*) AS gold_rows FROM gold_days GROUP BY name) USING (name)
GROUP BY name, gold_rows
HAVING source_rows > 1
"""


def restatement_screen_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol-days that would enter or leave the 2 percent screen after applying the restatements."""
    return preview_screen_impact(
        load(spark, data_dir, "gold_days"),
        cast_corrections(load(spark, data_dir, "restatements")),
    )


RESTATEMENT_SCREEN_IMPACT_SQL = f"""
SELECT name, timestamp, if({sql.ON_SCREEN}, 'entered', 'left') AS effect, delta_total_percents AS new_move,
       restatement_id
FROM {LAST_RESTATEMENTS} AS source
WHERE {sql.ON_SCREEN} <> EXISTS (
    FROM {sql.GOLD_DAYS} WHERE name = source.name AND timestamp = source.timestamp AND {sql.ON_SCREEN}
)
"""
