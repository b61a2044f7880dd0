"""Data quality reports for bars: rule violations, price and name typos, duplicates, gaps, coverage and heavy hitters."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from barlake.functions.bars import percent_move
from barlake.functions.dates import month_start
from barlake.functions.values import finite, is_finite, bit_mask
from barlake.operators.lookup import LookupTable
from barlake.operators.sketches import estimate_frequent_values
from barlake.schemas import NUMERIC_COLUMNS, PRICE_COLUMNS, SILVER_SCHEMA
from barlake.workspace import materialize

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14

# A heavy hitter is 2 percent of a delivery. The threshold is lower by more than the sketch error, so none is missed.
HEAVY_HITTER_SHARE = 0.0175

# Factors by which a price is off when its decimal point is shifted one or two places.
DECIMAL_SHIFT_FACTORS = (0.01, 0.1, 10.0, 100.0)

# Printable ASCII characters and their full-width Unicode forms, which are at a fixed code point offset.
ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in ASCII)


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated `rule`."""
    violations = array(
        *(
            when(is_violated, rule)
            for rule, is_violated in _build_violation_conditions().items()
        )
    )
    return bars.select(*SILVER_SCHEMA.names, explode(violations).alias("rule")).filter(
        isnotnull("rule")
    )


def violates_any_rule() -> Column:
    """Return a predicate that is true for bars reported by `find_rule_violations`. It is never null."""
    return reduce(or_, _build_violation_conditions().values())


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. Value rules apply only when all five numeric columns are finite."""
    all_finite = reduce(and_, map(is_finite, NUMERIC_COLUMNS))
    high, low = col("high"), col("low")
    out_of_range = (least("open", "close") < low) | (greatest("open", "close") > high)
    return {
        "no_key": isnull("date") | isnull("name"),
        "not_finite": ~all_finite,
        "price_not_positive": all_finite & (least(*PRICE_COLUMNS) <= 0),
        "negative_volume": all_finite & (col("volume") < 0),
        "high_below_low": all_finite & (high < low),
        "outside_range": all_finite & (high >= low) & out_of_range,
    }


def find_close_decimal_errors(bars: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find bars whose close is within the low-high range only after shifting its decimal point.

    These bars produce outlier moves in gold, but deleting them would lose a real trading day. To support a correction,
    the result includes the `factor` by which the close is off, the current `move` and the corrected `mended_move`.
    """
    close = col("close")
    lower = col("low") * (1 - tolerance)
    upper = col("high") * (1 + tolerance)
    is_valid = (
        reduce(and_, map(is_finite, PRICE_COLUMNS))
        & (col("low") > 0)
        & col("open").between(lower, upper)
    )
    factor = coalesce(
        *(
            when((close / shift).between(lower, upper), shift)
            for shift in DECIMAL_SHIFT_FACTORS
        )
    )
    return (
        bars.filter(is_valid & ~close.between(lower, upper) & factor.isNotNull())
        .withColumns(
            {
                "factor": factor,
                "move": percent_move(),
                "mended_move": percent_move(close / factor),
            }
        )
        .select("name", "date", "close", "factor", "move", "mended_move")
    )


def find_name_variants(bars: DataFrame) -> DataFrame:
    """Find names that differ from a more frequent name only in case, spaces or character width.

    Names are compared exactly everywhere else, so a variant's `bars` are not counted under its `usual_name`.
    """
    normalized_name = F.upper(
        translate(regexp_replace("name", r"\p{Z}", ""), FULL_WIDTH, ASCII)
    )
    name_counts = (
        bars.dropna(subset="name").groupBy("name").agg(count("*").alias("bars"))
    )
    names = materialize(name_counts.withColumn("plain", normalized_name))
    most_frequent = min_by("name", struct(-col("bars"), "name"))
    canonical_names = (
        names.groupBy("plain")
        .agg(
            most_frequent.alias("usual_name"),
            F.max("bars").alias("usual_bars"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    variants = (
        LookupTable(canonical_names, ["plain"])
        .join(names)
        .filter(col("name") != col("usual_name"))
    )
    return variants.select("name", "bars", "usual_name", "usual_bars")


def find_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Find symbol-days with duplicate bars and report the `extra_volume` the duplicates add to gold."""
    extra_volume = coalesce((col("count") - 1) * finite("volume"), lit(0.0))
    return (
        bars.groupBy(SILVER_SCHEMA.names)
        .count()
        .groupBy("name", "date")
        .agg(
            F.sum("count").alias("bars"),
            count("*").alias("distinct_bars"),
            F.sum(extra_volume).alias("extra_volume"),
        )
        .filter(col("bars") > col("distinct_bars"))
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing trading days between each symbol's first and last bar.

    A trading day is a date on which any symbol has a bar, so weekends and holidays neither count nor split a gap.
    """
    symbol_dates = bars.select("name", "date").dropna()
    # One row per calendar day, so the unpartitioned window and the broadcast both stay small.
    day_index = (
        symbol_dates.select("date")
        .distinct()
        .withColumn("day", row_number().over(Window.orderBy("date")))
    )
    calendar = broadcast(materialize(day_index))
    previous_run_end = lag("last").over(Window.partitionBy("name").orderBy("first"))
    return (
        _find_consecutive_day_runs(symbol_dates.join(calendar, "date"))
        .select(
            "name",
            (previous_run_end + 1).alias("since"),
            (col("first") - 1).alias("until"),
        )
        .filter("since <= until")
        .join(calendar.toDF("gap_start", "since"), "since")
        .join(calendar.toDF("gap_end", "until"), "until")
        .selectExpr(
            "name", "gap_start", "gap_end", "bigint(until - since + 1) AS missing_days"
        )
    )


def summarize_months(bars: DataFrame) -> DataFrame:
    """Compute control totals per calendar month. Bars with a null date are grouped under a null month."""
    return bars.groupBy(month_start("date").alias("month")).agg(
        count("*").alias("bars"),
        count_distinct("name").alias("symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(finite("volume").cast("double")).alias("volume_total"),
    )


def estimate_active_symbols(bars: DataFrame) -> DataFrame:
    """Compute exact bar counts and approximate distinct symbol counts at the `day`, `month` and `all` levels.

    A single scan builds one HyperLogLog sketch per day, and the sketches are merged for the coarser levels.
    """
    daily_sketches = (
        bars.dropna(subset=["date", "name"])
        .groupBy("date")
        .agg(
            count("*").alias("bars"),
            hll_sketch_agg(xxhash64("name"), SKETCH_BITS).alias("sketch"),
        )
        .withColumn("month", month_start("date"))
    )
    periods = daily_sketches.rollup("month", "date").agg(
        F.sum("bars").alias("bars"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("symbols"),
    )
    level = (
        when(isnotnull("date"), "day")
        .when(isnotnull("month"), "month")
        .otherwise("all")
    )
    return periods.select(
        level.alias("level"),
        coalesce("date", "month").alias("period_start"),
        "bars",
        "symbols",
    )


def estimate_heavy_hitter_symbols(
    bars: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find symbols that account for at least `min_share` of a delivery's bars, ignoring null names.

    Counts are accurate to within 0.1 percent of the delivery size.
    """
    return estimate_frequent_values(bars, ["delivery"], "name", min_share).toDF(
        "delivery", "name", "bars", "delivery_bars"
    )


def _find_consecutive_day_runs(symbol_days: DataFrame) -> DataFrame:
    """Return the `first` and `last` day of each run of consecutive `day` numbers per symbol, split every 64 days.

    Days are packed into 64-bit bitmaps, so only one row per symbol and 64-day block is shuffled.
    """
    bit_index = col("day") % 64
    bitmap = col("word")

    def find_boundary_days(neighbor_mask: Column) -> Column:
        boundary_bits = bitmap.bitwiseAND(bitwise_not(neighbor_mask))
        days = sequence("base", col("base") + 63)
        return F.filter(days, lambda _, position: bit_get(boundary_bits, position) == 1)

    starts = find_boundary_days(shiftleft(bitmap, 1))
    ends = find_boundary_days(shiftrightunsigned(bitmap, 1))
    return (
        symbol_days.groupBy("name", (col("day") - bit_index).alias("base"))
        .agg(bit_or(bit_mask(bit_index)).alias("word"))
        .select("name", inline(arrays_zip(starts, ends)).alias("first", "last"))
    )
