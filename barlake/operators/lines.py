"""Parse, validate and order raw CSV bar records stored in a `line` column."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import StructType

from barlake.functions.dates import utc_day
from barlake.functions.parsing import parse_lines
from barlake.functions.values import is_blank
from barlake.operators.lookup import LookupTable
from barlake.operators.ordering import add_global_row_number
from barlake.schemas import BRONZE_SCHEMA, NUMERIC_COLUMNS

DATES_PER_BATCH = 5

# Tokens that the feed uses for missing numeric values.
NULL_TOKENS = ("", "NA", "NULL")


def order_by_date(
    lines: DataFrame, dates_per_batch: int = DATES_PER_BATCH
) -> DataFrame:
    """Return non-blank lines with their `date_text`, `position` in date order and `batch`.

    `date_text` is the text before the first comma, and `line_id` breaks ties. Each batch holds `dates_per_batch`
    consecutive `date_text` values, so no date is split across batches.
    """
    dated_lines = lines.filter(~is_blank("line")).withColumn(
        "date_text", substring_index("line", ",", 1)
    )
    # Each malformed line can add a distinct `date_text`, so its cardinality grows with the archive.
    ranked_dates = add_global_row_number(
        dated_lines.select("date_text").distinct(), ["date_text"], "rank"
    )
    date_batches = ranked_dates.select(
        "date_text", floor((col("rank") - 1) / dates_per_batch).alias("batch")
    )
    batched_lines = LookupTable(date_batches, ["date_text"]).join(dated_lines)
    return add_global_row_number(
        batched_lines, ["date_text", "line_id"], "position"
    ).select(*dated_lines.columns, "position", "batch")


def parse_bars(lines: DataFrame, schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Parse each non-blank line into a bar. Malformed or missing fields are null. Supports streaming DataFrames."""
    return parse_lines(lines.filter(~is_blank("line")), schema).select("bar.*")


def validate_lines(lines: DataFrame, schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Return non-blank lines with their parsed `bar` and a rejection `reason`, which is null for valid lines.

    The reason is the first failed check. Dates after the day of `landed_at` are rejected, because a single
    future-dated bar would advance the gold watermark and finalize every earlier day.
    """
    raw_fields, bar = col("fields"), col("bar")
    parse_failures = (
        bar[name].isNull() & ~trim(raw_fields[name]).isin(*NULL_TOKENS)
        for name in NUMERIC_COLUMNS
    )
    reason = (
        when(raw_fields["date"] == "date", "header")
        .when(raw_fields["ragged"].isNotNull(), "field_count")
        .when(bar["date"].isNull(), "bad_date")
        .when(bar["date"] > utc_day("landed_at"), "future_date")
        .when(bar["name"].isNull(), "no_name")
        .when(reduce(or_, parse_failures), "bad_number")
    )
    return (
        parse_lines(lines.filter(~is_blank("line")), schema)
        .withColumn("reason", reason)
        .drop("fields")
    )


def measure_volume_rounding_errors(lines: DataFrame) -> DataFrame:
    """Measure, per affected symbol, the rounding error from storing integer volumes as 32-bit floats in bronze."""
    fields = parse_lines(lines).select("fields.name", "fields.volume")
    exact_volume = col("volume").try_cast("long")
    error = F.abs(exact_volume - exact_volume.cast("float").cast("long"))
    return (
        fields.filter(isnotnull("name") & col("volume").rlike(r"\A[0-9]{1,15}\z"))
        .groupBy("name")
        .agg(
            count("*").alias("bars"),
            count_if(error > 0).alias("changed_bars"),
            F.sum(error).alias("total_error"),
            F.max(error).alias("max_error"),
        )
        .filter(col("changed_bars") > 0)
    )
