"""Medallion streaming stages from CSV files to gold, run individually and end to end."""

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.dates import utc_midnight, utc_day
from barlake.jobs import launcher
from barlake.jobs.maintenance import upsert_late_bars
from barlake.operators.lateness import find_late_symbol_days
from barlake.operators.repair import repair_bars
from barlake.plans import shared_sql as sql
from barlake.plans.feed import FEED_QUARANTINE_SQL
from barlake.plans.inputs import (
    corrections_from_csv,
    create_empty_lake,
    create_lake_with_feed,
)
from barlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, SYMBOL_DAY_KEY
from barlake.sources.catalog import load_stream, load, table_path
from barlake.sources.csv_files import LANDING_DATE_COLUMN
from barlake.sources.landing import land_deliveries, land_rows
from barlake.sources.tables import append_to_table, read_table
from barlake.sources.versioned import VersionedTable
from barlake.streaming.followers import start_tail
from barlake.streaming.medallion import (
    run_stages,
    start_aggregation,
    start_ingest,
    start_repair,
)
from barlake.workspace import new_scratch_path


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as CSV files and stream them into a typed bronze table, keeping malformed rows."""
    lake = create_lake_with_feed(spark, data_dir)
    start_ingest(spark, lake).awaitTermination()
    return read_table(spark, lake.bronze, BRONZE_SCHEMA)


BRONZE_CSV_INGEST_SQL = f"SELECT date, open, high, low, close, volume, name FROM {sql.parse_bars('feed_lines')}"


def silver_repair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze bars into a silver table, filling missing prices and volumes."""
    lake = create_empty_lake(spark, bronze=table_path(data_dir, "bronze_bars"))
    start_repair(spark, lake).awaitTermination()
    return read_table(spark, lake.silver, SILVER_SCHEMA).select(SILVER_SCHEMA.names)


SILVER_REPAIR_STREAM_SQL = (
    f"SELECT * EXCLUDE (delivery) FROM {sql.repaired('bronze_bars')}"
)


def gold_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver stream into a gold table, appending each symbol-day once its window closes."""
    lake = create_empty_lake(spark, silver=table_path(data_dir, "silver_bars"))
    start_aggregation(spark, lake).awaitTermination()
    return VersionedTable(spark, lake.gold).read()


GOLD_DAILY_STREAM_SQL = f"SELECT * FROM {sql.closed_days('silver_bars')}"


def gold_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold by resuming the stream for each silver delivery, dropping late bars for closed windows."""
    return launcher.aggregate_by_delivery(
        spark, create_empty_lake(spark), load(spark, data_dir, "silver_bars")
    ).read()


GOLD_LATE_DATA_SQL = f"SELECT * FROM {sql.closed_days_on_time('(FROM silver_bars)')}"


def late_bar_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold one delivery at a time, then upsert the days with dropped late bars in one commit; return gold."""
    bars = load(spark, data_dir, "silver_bars")
    gold = launcher.aggregate_by_delivery(spark, create_empty_lake(spark), bars)
    upsert_late_bars(gold, bars)
    return gold.read()


LATE_BAR_SETTLEMENT_SQL = GOLD_DAILY_STREAM_SQL


def gold_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the gold table, printing the first rows of each micro-batch; return all emitted rows."""
    tail_dir = new_scratch_path(spark, "tail")
    output_table = VersionedTable(spark, f"{tail_dir}/rows")
    start_tail(
        load_stream(spark, data_dir, "gold_days"), f"{tail_dir}/progress", output_table
    ).awaitTermination()
    return output_table.read()


GOLD_TAIL_SQL = f"SELECT * FROM {sql.GOLD_DAYS}"


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed through persisted bronze, silver and gold tables; return gold."""
    lake = create_lake_with_feed(spark, data_dir)
    run_stages(spark, lake)
    return VersionedTable(spark, lake.gold).read()


MEDALLION_END_TO_END_SQL = (
    f"SELECT * FROM {sql.closed_days(sql.repaired(sql.parse_bars('feed_lines')))}"
)


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume all three stages between the feed's deliveries; return gold."""
    lake = create_empty_lake(spark)
    launcher.run_by_delivery(spark, lake, load(spark, data_dir, "feed_lines"))
    return VersionedTable(spark, lake.gold).read()


MEDALLION_RESTART_SQL = f"SELECT * FROM {sql.closed_days_on_time(sql.repaired(sql.parse_bars('feed_lines')))}"


def medallion_guarded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each delivery, quarantining invalid lines and upserting late bars.

    Returns gold with the number of late bars for each symbol-day.
    """
    lake = create_empty_lake(spark)
    lines = load(spark, data_dir, "feed_lines").withColumn(
        LANDING_DATE_COLUMN, utc_day("landed_at")
    )
    launcher.run_by_delivery(spark, lake, lines, launcher.run_guarded)
    late_symbol_days = find_late_symbol_days(
        launcher.read_bars_with_delivery(spark, lake)
    )
    counts = late_symbol_days.select(
        "name", utc_midnight("date").alias("timestamp"), "late_bars"
    )
    return (
        VersionedTable(spark, lake.gold)
        .read()
        .join(counts, list(SYMBOL_DAY_KEY), "left")
        .fillna(0, "late_bars")
    )


PASSING_BARS = f"(FROM {sql.parse_bars('feed_lines')} ANTI JOIN ({FEED_QUARANTINE_SQL}) USING (line_id))"
MEDALLION_GUARDED_RUN_SQL = f"""
SELECT name, date::TIMESTAMP AS timestamp, {sql.GOLD_METRICS}, count(*) FILTER (is_late) AS late_bars
FROM {sql.flag_late_bars(sql.repaired(PASSING_BARS))}
GROUP BY name, date
QUALIFY date < max(date) OVER ()
"""


def medallion_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze to gold, append bars with two new columns and resume the same streams; return silver."""
    lake = create_empty_lake(spark)
    for table_name in ("bronze_bars", "bronze_wide_bars"):
        append_to_table(load(spark, data_dir, table_name), lake.bronze)
        for start_stage in (start_repair, start_aggregation):
            start_stage(spark, lake).awaitTermination()
    evolved_schema = repair_bars(read_table(spark, lake.bronze, BRONZE_SCHEMA)).schema
    return read_table(spark, lake.silver, evolved_schema).drop("delivery", "loaded_at")


MEDALLION_SCHEMA_CHANGE_SQL = f"""
SELECT * EXCLUDE (delivery) FROM {sql.repaired("(FROM bronze_bars UNION ALL BY NAME FROM bronze_wide_bars)")}
"""


def medallion_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all three stages and the gold consumer running while each delivery's files land in batches.

    Returns the consumer's output. A bar is late if an earlier delivery closed its daily window.
    """
    lake = create_empty_lake(spark)
    lines = load(spark, data_dir, "feed_lines")
    output_table = VersionedTable(spark, new_scratch_path(spark, "followed"))
    launcher.run_live(
        spark, lake, lambda: land_deliveries(lines, lake.landing), output_table
    )
    return output_table.read()


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from CSV files, then run the delete, screen, merge, time travel and trend steps; return gold."""
    corrections = corrections_from_csv(spark, data_dir)
    watchlist = load(spark, data_dir, "watchlist")
    return launcher.run_pipeline(
        spark, create_lake_with_feed(spark, data_dir), corrections, watchlist
    )


LAKEHOUSE_FULL_RUN_SQL = f"""
SELECT * FROM {sql.add_fitted_values(sql.merge_corrections_by_symbol(sql.exclude_big_moves(f"({MEDALLION_END_TO_END_SQL})")))}
"""


def concurrent_append_and_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete from and merge into gold while the daily stream appends; return the final gold rows."""
    lake = create_empty_lake(spark)
    deliveries = land_rows(
        load(spark, data_dir, "silver_bars"), "delivery", lake.silver
    )
    return launcher.correct_while_streaming(
        spark, lake, deliveries, corrections_from_csv(spark, data_dir)
    ).read()
