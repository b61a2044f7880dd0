"""Bronze-to-silver cleaning: impute missing prices and volumes, and report on missing values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from barlake.functions.values import is_missing
from barlake.schemas import NUMERIC_COLUMNS

# Maps each price column to the column used to fill its missing values.
FALLBACK_PRICE_COLUMNS = {
    "open": "close",
    "high": "low",
    "low": "high",
    "close": "open",
}


def repair_bars(bars: DataFrame) -> DataFrame:
    """Cast numeric columns to double, then fill missing prices from their fallback columns and missing volume with 0.

    If both prices in a pair are missing, both take the raw close (or raw low), whether null or NaN. The repair is
    idempotent, keeps every row and leaves other columns unchanged. Supports streaming DataFrames.
    """
    raw = {name: col(name).cast("double") for name in NUMERIC_COLUMNS}
    repaired = {"volume": _fill_missing(raw["volume"], lit(0.0))}
    for column in ("open", "high"):
        fallback_column = FALLBACK_PRICE_COLUMNS[column]
        repaired[column] = _fill_missing(raw[column], raw[fallback_column])
        repaired[fallback_column] = _fill_missing(
            raw[fallback_column], repaired[column]
        )
    return bars.withColumns(repaired)


def flag_missing_values(bars: DataFrame) -> DataFrame:
    """Return bars with missing values, replacing each numeric column with a `<column>_missing` flag."""
    flags = {f"{name}_missing": is_missing(name) for name in NUMERIC_COLUMNS}
    return (
        bars.filter(reduce(or_, flags.values()))
        .withColumns(flags)
        .drop(*NUMERIC_COLUMNS)
    )


def audit_repair(bars: DataFrame) -> DataFrame:
    """Count null, NaN, repairable and unrepairable values for each symbol and field that has missing values."""

    def count_missing(field: str) -> Column:
        fillable = (
            ~is_missing(FALLBACK_PRICE_COLUMNS[field])
            if field in FALLBACK_PRICE_COLUMNS
            else lit(True)
        )
        return struct(
            lit(field).alias("field"),
            count_if(isnull(field)).alias("null_values"),
            count_if(isnan(field)).alias("nan_values"),
            count_if(is_missing(field) & fillable).alias("repaired"),
        )

    missing_count = col("null_values") + col("nan_values")
    return (
        bars.groupBy("name")
        .agg(
            count("*").alias("bars"),
            array(*map(count_missing, NUMERIC_COLUMNS)).alias("fields"),
        )
        .select("name", "bars", inline("fields"))
        .filter(missing_count > 0)
        .select("name", "field", "bars", "null_values", "nan_values", "repaired")
        .withColumn("unrepaired", missing_count - col("repaired"))
    )


def _fill_missing(value: Column, fallback: Column) -> Column:
    return when(is_missing(value), fallback).otherwise(value)
