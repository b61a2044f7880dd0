"""Streaming queries outside the three medallion stages. Each processes its source table and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.operators import summaries
from barlake.plans import shared_sql as sql
from barlake.plans.inputs import create_gold_table
from barlake.plans.versions import COMMITTED_CHANGES, PAST_VERSION
from barlake.schemas import BRONZE_SCHEMA
from barlake.sources.catalog import load_stream, load
from barlake.sources.versioned import VersionedTable
from barlake.streaming.aggregates import aggregate_trailing_weeks
from barlake.streaming.change_feed import (
    APPEND_FEED_SCHEMA,
    start_committed_changes,
    start_append_feed,
)
from barlake.streaming.followers import ALERTS_SCHEMA, start_alerts, start_deduplication
from barlake.streaming.sinks import start_table_sink
from barlake.streaming.upserts import (
    start_restating,
    start_summary_stream,
    make_summary_upsert_handler,
)
from barlake.workspace import new_scratch_path


def gold_live_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily totals that include late bars and do not wait for the daily window to close."""
    return _run_summary_stream(
        load_stream(spark, data_dir, "silver_bars"),
        summaries.build_daily_totals_summary(),
    )


GOLD_LIVE_TOTALS_STREAM_SQL = f"""
SELECT name, date::TIMESTAMP AS timestamp, {sql.GOLD_METRICS}, count(*) AS bars
FROM silver_bars
WHERE date IS NOT NULL
GROUP BY name, date
"""


def restatement_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the restatement stream into gold by symbol and day; return the updated table."""
    gold = create_gold_table(spark, data_dir)
    start_restating(
        load_stream(spark, data_dir, "restatements"),
        gold,
        new_scratch_path(spark, "progress"),
    ).awaitTermination()
    return gold.read()


RESTATEMENT_UPSERT_STREAM_SQL = f"""
WITH gold AS {sql.GOLD_DAYS},
source AS (
    SELECT name, timestamp,
           first(max_range ORDER BY delivery, restatement_id) AS max_range,
           first(volume_sum ORDER BY delivery, restatement_id) AS volume_sum,
           last(delta_total_percents ORDER BY delivery, restatement_id) AS delta_total_percents
    FROM {sql.typed("restatements")}
    WHERE name IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY name, timestamp
)
SELECT * FROM gold ANTI JOIN source USING (name, timestamp)
UNION ALL
SELECT gold.* REPLACE (source.delta_total_percents AS delta_total_percents)
FROM gold JOIN source USING (name, timestamp)
UNION ALL
SELECT * FROM source ANTI JOIN gold USING (name, timestamp)
"""


def gold_tail_from_version(
    spark: SparkSession, data_dir: str, version: int = PAST_VERSION
) -> DataFrame:
    """Consume the change feed and return the rows appended by the daily stream after `version`."""
    output_table = VersionedTable(
        spark, new_scratch_path(spark, "followed"), APPEND_FEED_SCHEMA
    )
    changes = load_stream(spark, data_dir, "gold_changes")
    commits = load_stream(spark, data_dir, "gold_commits")
    start_append_feed(
        changes, commits, version, output_table, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return output_table.read().withColumnRenamed("source_version", "version")


GOLD_TAIL_FROM_VERSION_SQL = f"""
SELECT version, {sql.GOLD_COLUMNS}
FROM {COMMITTED_CHANGES} JOIN gold_commits USING (version)
WHERE version > {PAST_VERSION} AND change_type = 'add' AND operation = 'STREAMING UPDATE'
"""


def change_feed_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each symbol's row count, screen hits and total volume from the gold change feed."""
    summary = summaries.build_symbol_totals_summary()
    totals = VersionedTable(spark, new_scratch_path(spark, "totals"), summary.schema)
    changes = load_stream(spark, data_dir, "gold_changes")
    commits = load_stream(spark, data_dir, "gold_commits")
    upsert_handler = make_summary_upsert_handler(summary, totals)
    start_committed_changes(
        changes, commits, upsert_handler, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return totals.read().filter(col("table_rows") > 0)


CHANGE_FEED_TOTALS_STREAM_SQL = f"""
SELECT name, sum(weight)::BIGINT AS table_rows,
       coalesce(sum(weight) FILTER ({sql.ON_SCREEN}), 0)::BIGINT AS screen_rows,
       coalesce(sum(weight * volume_sum) FILTER (isfinite(volume_sum)), 0) AS volume_total
FROM (SELECT *, CASE change_type WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END AS weight FROM {COMMITTED_CHANGES})
GROUP BY name
HAVING table_rows > 0
"""


def watchlist_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each day on which a watchlist symbol fell by more than 2 percent."""
    gold = load_stream(spark, data_dir, "gold_days")
    watchlist = load(spark, data_dir, "watchlist")
    alerts = VersionedTable(spark, new_scratch_path(spark, "alerts"), ALERTS_SCHEMA)
    start_alerts(
        gold, watchlist, alerts, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return alerts.read()


WATCHLIST_ALERT_STREAM_SQL = f"""
SELECT DISTINCT name, timestamp::DATE AS day
FROM {sql.GOLD_DAYS} SEMI JOIN watchlist USING (name)
WHERE timestamp IS NOT NULL AND {sql.ON_SCREEN}
"""


def bars_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze stream so that gold does not double-count redelivered bars."""
    deduplicated_table = VersionedTable(
        spark, new_scratch_path(spark, "bars"), BRONZE_SCHEMA
    )
    bars = load_stream(spark, data_dir, "bronze_bars").drop("delivery")
    start_deduplication(
        bars, deduplicated_table, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return deduplicated_table.read()


BARS_DEDUP_STREAM_SQL = "SELECT DISTINCT * EXCLUDE (delivery) FROM bronze_bars"


def trailing_weeks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's range, volume and move over four-week sliding windows, emitted weekly as they close."""
    windows = aggregate_trailing_weeks(load_stream(spark, data_dir, "silver_bars"))
    output_path = new_scratch_path(spark, "weeks")
    start_table_sink(
        windows, output_path, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return spark.read.schema(windows.schema).parquet(output_path)


TRAILING_WEEKS_STREAM_SQL = """
SELECT name, window_start, window_start + 28 AS window_end, count(*) AS bars,
       max(high - low) FILTER (isfinite(high - low)) AS max_range,
       sum(volume) FILTER (isfinite(volume)) AS volume_sum,
       sum(move) FILTER (isfinite(move)) AS delta_total_percents
FROM (
    SELECT *, (open - close) / nullif(open, 0) * 100 AS move,
           date_trunc('week', date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM silver_bars
)
WHERE window_start + 28 < (SELECT max(date) FROM silver_bars)
GROUP BY name, window_start
"""


def fall_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's screen hits on the gold stream, with a maximum gap of three days between hits."""
    return _run_summary_stream(
        load_stream(spark, data_dir, "gold_days"),
        summaries.build_fall_episodes_summary(),
    )


FALL_EPISODES_STREAM_SQL = f"""
WITH hits AS (SELECT name, timestamp::DATE AS day, y FROM {sql.USABLE_MOVES} WHERE y > 2),
starts AS (
    SELECT DISTINCT name, day AS first_day FROM hits AS hit
    WHERE NOT EXISTS (FROM hits WHERE name = hit.name AND day BETWEEN hit.day - 3 AND hit.day - 1)
)
SELECT hits.name, first_day, max(day) AS last_day, count(*) AS hits, sum(y) AS total_move, max(y) AS worst_move
FROM hits ASOF JOIN starts ON hits.name = starts.name AND day >= first_day
GROUP BY hits.name, first_day
"""


def symbol_freshness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest date on the bronze stream and flag symbols more than a week behind as stale."""
    return summaries.flag_stale_symbols(
        _run_summary_stream(
            load_stream(spark, data_dir, "bronze_bars"),
            summaries.build_latest_bars_summary(),
        )
    )


SYMBOL_FRESHNESS_STREAM_SQL = """
SELECT name, date AS last_date, count(*) AS bars_on_last_date,
       (max(date) OVER () - date)::INT AS days_behind, days_behind > 7 AS silent
FROM bronze_bars
WHERE name IS NOT NULL AND date IS NOT NULL
GROUP BY name, date
QUALIFY date = max(date) OVER (PARTITION BY name)
"""


def _run_summary_stream(
    rows: DataFrame, summary: summaries.IncrementalSummary
) -> DataFrame:
    spark = rows.sparkSession
    table = VersionedTable(spark, new_scratch_path(spark, "summary"), summary.schema)
    start_summary_stream(
        rows, summary, table, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return table.read()
