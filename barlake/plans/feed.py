"""Queries on raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.archive import export_history, quarantine_lines
from barlake.operators.lateness import count_line_outcomes
from barlake.operators.lines import measure_volume_rounding_errors
from barlake.plans import shared_sql as sql
from barlake.sources.catalog import load
from barlake.workspace import new_scratch_path


def history_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the symbol-ordered archive as date-ordered CSV batches for replay.

    Returns each line with its position and batch number.
    """
    return export_history(
        load(spark, data_dir, "history_lines"), new_scratch_path(spark, "export")
    )


HISTORY_ORDERED_EXPORT_SQL = """
SELECT line_id, line, split_part(line, ',', 1) AS date_text,
       row_number() OVER (ORDER BY date_text, line_id) AS position,
       (dense_rank() OVER (ORDER BY date_text) - 1) // 5 AS batch
FROM history_lines
WHERE trim(line, ' ') <> ''
"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into typed bars and quarantined lines; return the quarantined lines with rejection reasons."""
    rejected = quarantine_lines(
        load(spark, data_dir, "feed_lines"), new_scratch_path(spark, "validated")
    )
    return rejected.select("line_id", "file_id", "line", "reason")


FEED_QUARANTINE_SQL = f"""
SELECT line_id, file_id, line,
       CASE WHEN fields[1] = 'date' THEN 'header'
            WHEN len(fields) <> 7 THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN date > make_timestamp(epoch_us(landed_at))::DATE THEN 'future_date'
            WHEN name IS NULL THEN 'no_name'
            WHEN list_count([open, high, low, close, volume])
                 < len(list_filter(fields[2:6], lambda f: trim(f, ' ') NOT IN ('', 'NA', 'NULL'))) THEN 'bad_number'
       END AS reason
FROM {sql.parse_bars("feed_lines")}
WHERE reason IS NOT NULL
"""


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's lines by outcome: blank, undated, dropped as late, pending in an open window or in gold."""
    return count_line_outcomes(load(spark, data_dir, "feed_lines"))


FEED_DELIVERY_REPORT_SQL = f"""
SELECT delivery, count(DISTINCT file_id) AS files, count(*) AS line_count,
       count(*) FILTER (fate = 'blank') AS blank,
       count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'late') AS late,
       count(*) FILTER (fate = 'withheld') AS withheld,
       count(*) FILTER (fate = 'in_gold') AS in_gold
FROM (
    SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN date IS NULL THEN 'undated' WHEN is_late THEN 'late'
                   WHEN date = max(date) OVER () THEN 'withheld' ELSE 'in_gold' END AS fate
    FROM {sql.flag_late_bars(sql.parse_lines("feed_lines"))}
)
GROUP BY delivery
"""


def volume_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's rounding error from storing archived volumes as 32-bit floats."""
    return measure_volume_rounding_errors(load(spark, data_dir, "history_lines"))


VOLUME_PRECISION_LOSS_SQL = f"""
SELECT name, count(*) AS bars, count(*) FILTER (error > 0) AS changed_bars,
       sum(error)::BIGINT AS total_error, max(error) AS max_error
FROM (
    SELECT name, abs(try_cast(fields[6] AS BIGINT) - try_cast(volume AS BIGINT)) AS error
    FROM {sql.parse_bars("history_lines")}
    WHERE name IS NOT NULL AND regexp_full_match(fields[6], '[0-9]{{1,15}}')
)
GROUP BY name
HAVING max(error) > 0
"""
