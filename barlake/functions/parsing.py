"""Parse CSV lines and manually entered text into typed values. Malformed values become null and never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_csv,
    lit,
    rpad,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, NumericType, StructType, TimestampType

from barlake.schemas import BRONZE_SCHEMA

# The lake's CSV dialect: embedded quotes are escaped by doubling, and malformed lines keep their valid fields.
# Spark's parser fails on lines with more than `maxColumns` fields, so the limit is set far above any corrupt line.
CSV_DIALECT = {"mode": "PERMISSIVE", "escape": '"', "maxColumns": "262144"}

# Accepted formats: decimal, scientific notation or NaN, and yyyy-MM-dd with an optional HH:mm:ss.
NUMBER_PATTERN = r"\A([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)\z"
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_lines(lines_df: DataFrame, schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Parse each CSV `line` into two added structs with the schema's columns: `fields` (strings) and `bar` (typed).

    `fields.ragged` is non-null if the field count differs from the schema. Used by all jobs and streams that read bars.
    """
    raw_schema = ", ".join(f"`{name}` string" for name in (*schema.names, "ragged"))
    fields = from_csv(
        "line", raw_schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "ragged"}
    )
    # `explode` makes Spark parse each line once. A plain projection would re-evaluate `from_csv` for every field.
    parsed_df = lines_df.withColumn("fields", explode(array(fields)))
    typed_columns = (
        parse_field(col("fields")[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return parsed_df.withColumn("bar", struct(*typed_columns))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`. Stricter than Spark's casts, which accept `1f`, `0x1p3` or `2025-03-17 junk`."""
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    if data_type == DateType():
        return when(trim(text).rlike(DATE_PATTERN), text.try_cast("date"))
    return (
        parse_timestamp(text)
        if data_type == TimestampType()
        else text.try_cast(data_type)
    )


def parse_number(text: Column | str, data_type: DataType | str = "double") -> Column:
    """Parse a number, ignoring leading and trailing spaces."""
    return when(trim(text).rlike(NUMBER_PATTERN), trim(text).try_cast(data_type))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a UTC timestamp, ignoring leading and trailing spaces. Date-only values default to midnight."""
    text = trim(text)
    with_time = rpad(text, len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")
    return when(
        text.rlike(TIMESTAMP_PATTERN), concat(with_time, lit("Z")).try_cast("timestamp")
    )
