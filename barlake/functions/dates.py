"""Date and timestamp conversions. Epoch arithmetic keeps them in UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    try_multiply,
    unix_date,
    unix_micros,
)

MICROS_PER_DAY = 86_400_000_000


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(
        try_multiply(unix_date(date).cast("long"), lit(MICROS_PER_DAY))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    epoch_days = (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def days_since(origin: dt.date, timestamp: Column | str) -> Column:
    """Return the fractional days from midnight UTC on `origin` to `timestamp`."""
    return (
        unix_micros(timestamp) - unix_micros(utc_midnight(lit(origin)))
    ) / MICROS_PER_DAY
