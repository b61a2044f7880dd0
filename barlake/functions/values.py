"""Column predicates and related aggregate helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnan,
    isnull,
    lit,
    pmod,
    trim,
    when,
)

INFINITY = float("inf")


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_missing(value: Column | str) -> Column:
    """Check whether a number is null or NaN. Never returns null."""
    return isnull(value) | isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null.

    Spark orders NaN above infinity, so two comparisons are enough, and both can be pushed down to the Parquet scan.
    """
    value = to_column(value)
    return value.isNotNull() & (value > -INFINITY) & (value < INFINITY)


def finite(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), to_column(value))


def exceeds(value: Column | str, threshold: float) -> Column:
    """Check whether a number is NaN or strictly greater than `threshold`. Never returns null.

    NaN is checked separately because some Parquet writers omit it from a row group's max statistic. With a plain
    comparison, predicate pushdown would skip such row groups and lose their NaN rows.
    """
    value = to_column(value)
    return value.isNotNull() & ((value > threshold) | isnan(value))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return isnull(text) | (trim(text) == "")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set. Combine masks into a bitset with `bit_or`."""
    return call_function("shiftleft", lit(1).cast("long"), pmod(position, lit(64)))


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks for multiple distinct values. Unlike variance, it has no rounding error."""
    return F.max(value) > F.min(value)
