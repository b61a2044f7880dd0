"""Per-bar price metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from barlake.functions.values import to_column


def price_range() -> Column:
    """Return high minus low. The result is negative if the two are swapped."""
    return col("high") - col("low")


def percent_move(close: Column | str = "close") -> Column:
    """Return open minus close as a percentage of open: positive when the price fell, null when open is zero."""
    return try_divide(col("open") - to_column(close), col("open")) * 100
