"""Batch queries on bronze and silver bars."""

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.archive import compact_by_month
from barlake.operators import quality
from barlake.operators.daily import aggregate_days, compute_bar_metrics
from barlake.operators.indicators import compute_technical_indicators
from barlake.operators.lateness import reconcile_late_bars
from barlake.operators.repair import audit_repair, flag_missing_values, repair_bars
from barlake.operators.screens import screen
from barlake.plans import shared_sql as sql
from barlake.sources.catalog import TABLE_SCHEMAS, load
from barlake.sources.tables import append_to_table, read_table
from barlake.workspace import new_scratch_path


def bronze_fall_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol-days that fell by more than 2 percent, computed directly from bronze in one batch."""
    return screen(aggregate_days(repair_bars(load(spark, data_dir, "bronze_bars"))))


BRONZE_FALL_SCREEN_SQL = f"SELECT * FROM {sql.aggregate_daily(sql.repaired('bronze_bars'))} WHERE {sql.ON_SCREEN}"


def bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each silver bar's event time, price range, percent move and absolute move."""
    return compute_bar_metrics(load(spark, data_dir, "silver_bars"))


BAR_METRICS_SQL = """
SELECT name, date::TIMESTAMP AS timestamp, high - low AS price_range,
       (open - close) / nullif(open, 0) * 100 AS move, abs(move) AS move_size
FROM silver_bars
"""


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold metrics for every symbol and date in silver, including the latest date and null dates."""
    return aggregate_days(load(spark, data_dir, "silver_bars"))


GOLD_DAILY_SQL = f"SELECT * FROM {sql.aggregate_daily('silver_bars')}"


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily close with its 12-day and 26-day EMAs and 14-day RSI."""
    return compute_technical_indicators(load(spark, data_dir, "silver_bars"))


def late_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute complete gold metrics for the symbol-days where the stream drops late-arriving bars."""
    return reconcile_late_bars(load(spark, data_dir, "silver_bars"))


LATE_BAR_RECONCILE_SQL = f"""
SELECT name, date::TIMESTAMP AS timestamp, {sql.GOLD_METRICS},
       count(*) FILTER (is_late) AS late_bars, if(bool_and(is_late), 'insert', 'update') AS action
FROM {sql.flag_late_bars("(FROM silver_bars)")}
GROUP BY name, date
HAVING bool_or(is_late)
"""


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars with two new columns to a stored bronze table, and read all rows back with the merged schema."""
    table_path = new_scratch_path(spark, "bronze")
    for name in ("bronze_bars", "bronze_wide_bars"):
        append_to_table(load(spark, data_dir, name), table_path)
    return read_table(spark, table_path, TABLE_SCHEMAS["bronze_bars"])


SCHEMA_EVOLUTION_SQL = (
    "SELECT * FROM bronze_bars UNION ALL BY NAME SELECT * FROM bronze_wide_bars"
)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into monthly partitions and return the new table's control totals."""
    compacted = compact_by_month(
        load(spark, data_dir, "bronze_bars"), new_scratch_path(spark, "bronze")
    )
    return quality.summarize_months(compacted)


BRONZE_COMPACTION_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS bars, count(DISTINCT name) AS symbols,
       min(date) AS first_date, max(date) AS last_date, sum(volume::DOUBLE) FILTER (isfinite(volume)) AS volume_total
FROM bronze_bars
GROUP BY month
"""


def missing_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze bars that need repair, with a missing-value flag for each numeric column."""
    return flag_missing_values(load(spark, data_dir, "bronze_bars"))


MISSING_VALUE_FLAGS_SQL = """
SELECT date, name, delivery,
       coalesce(isnan(open), true) AS open_missing, coalesce(isnan(high), true) AS high_missing,
       coalesce(isnan(low), true) AS low_missing, coalesce(isnan(close), true) AS close_missing,
       coalesce(isnan(volume), true) AS volume_missing
FROM bronze_bars
WHERE open_missing OR high_missing OR low_missing OR close_missing OR volume_missing
"""


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and repaired bronze values per symbol and field."""
    return audit_repair(load(spark, data_dir, "bronze_bars"))


REPAIR_AUDIT_SQL = """
SELECT name, field, count(*) AS bars,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (isnan(value)) AS nan_values,
       count(*) FILTER (coalesce(isnan(value), true) AND NOT isnan(partner)) AS repaired,
       null_values + nan_values - repaired AS unrepaired
FROM (
    SELECT name, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([open, high, low, close, volume]) AS value, unnest([close, low, high, open, 0]) AS partner
    FROM bronze_bars
)
GROUP BY name, field
HAVING null_values + nan_values > 0
"""


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver bars with invalid or inconsistent values, one row per violated rule."""
    return quality.find_rule_violations(load(spark, data_dir, "silver_bars"))


BAR_RULE_VIOLATIONS_SQL = """
WITH bars AS (SELECT * EXCLUDE (delivery) FROM silver_bars),
sound AS (FROM bars WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume))
SELECT *, 'no_key' AS rule FROM bars WHERE date IS NULL OR name IS NULL
UNION ALL SELECT *, 'not_finite' FROM (FROM bars EXCEPT ALL FROM sound)
UNION ALL SELECT *, 'price_not_positive' FROM sound WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT *, 'negative_volume' FROM sound WHERE volume < 0
UNION ALL SELECT *, 'high_below_low' FROM sound WHERE high < low
UNION ALL SELECT *, 'outside_range' FROM sound
WHERE high >= low AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
"""


def slipped_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver bars whose close is off by a power of ten, with the corrected move."""
    return quality.find_close_decimal_errors(load(spark, data_dir, "silver_bars"))


SLIPPED_CLOSES_SQL = """
SELECT name, date, close,
       list_filter([0.01, 0.1, 10, 100]::DOUBLE[], lambda slip: close / slip BETWEEN low * 0.95 AND high * 1.05)[1]
           AS factor,
       (open - close) / open * 100 AS move, (open - close / factor) / open * 100 AS mended_move
FROM silver_bars
WHERE isfinite(open + high + low + close) AND low > 0 AND open BETWEEN low * 0.95 AND high * 1.05
  AND close NOT BETWEEN low * 0.95 AND high * 1.05 AND factor IS NOT NULL
"""


def symbol_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze symbol names that differ from another only in case, whitespace or character width."""
    return quality.find_name_variants(load(spark, data_dir, "bronze_bars"))


SYMBOL_NAME_VARIANTS_SQL = r"""
WITH names AS (
    SELECT name, count(*) AS bars, list_transform(
        string_split(regexp_replace(name, '\pZ', '', 'g'), ''),
        lambda letter: upper(if(unicode(letter) BETWEEN 65281 AND 65374, chr(unicode(letter) - 65248), letter))
    ) AS plain
    FROM bronze_bars
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT name, bars, first(name) OVER spellings AS usual_name, first(bars) OVER spellings AS usual_bars
FROM names
WINDOW spellings AS (PARTITION BY plain ORDER BY bars DESC, name)
QUALIFY name <> usual_name
"""


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbol-days whose gold metrics are inflated by duplicate silver bars."""
    return quality.find_duplicate_bars(load(spark, data_dir, "silver_bars"))


DUPLICATE_BARS_SQL = """
SELECT name, date, count(*) AS bars, count(*) FILTER (nth = 1) AS distinct_bars,
       coalesce(sum(volume) FILTER (nth > 1 AND isfinite(volume)), 0) AS extra_volume
FROM (SELECT *, row_number() OVER (PARTITION BY date, open, high, low, close, volume, name) AS nth FROM silver_bars)
GROUP BY name, date
HAVING max(nth) > 1
"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days on which a listed symbol has no bronze bar."""
    return quality.find_trading_gaps(load(spark, data_dir, "bronze_bars"))


MISSING_TRADING_DAYS_SQL = """
WITH traded AS (SELECT DISTINCT name, date FROM bronze_bars WHERE name IS NOT NULL AND date IS NOT NULL),
steps AS (SELECT name, date AS since, lead(date) OVER (PARTITION BY name ORDER BY date) AS until FROM traded)
SELECT name, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT date FROM traded) ON date > since AND date < until
GROUP BY name, since
"""


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols in bronze per day, per month and overall."""
    return quality.estimate_active_symbols(load(spark, data_dir, "bronze_bars"))


def heavy_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that make up about 2 percent or more of a delivery's bronze bars, with estimated counts."""
    return quality.estimate_heavy_hitter_symbols(load(spark, data_dir, "bronze_bars"))
