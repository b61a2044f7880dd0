"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlake.plans import (
    bars,
    corrections,
    feed,
    market,
    medallion,
    models,
    streams,
    trends,
    versions,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            medallion,
            bars,
            corrections,
            versions,
            streams,
            trends,
            market,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
