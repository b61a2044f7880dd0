"""Audit changes to the gold table across versions. See `barlake.operators.versions` for `changes` and `commits`.

All windows run over rows pre-aggregated by version, so no window partition has more rows than there are commits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, lead, lit, when

from barlake.operators.lookup import LookupTable
from barlake.operators.screens import SCREEN_THRESHOLD, passes_screen
from barlake.operators.versions import (
    change_weight,
    filter_committed_changes,
    count_copies_at_version,
    row_columns,
    filter_affected_changes,
)
from barlake.schemas import MOVE_COLUMN, SYMBOL_DAY_KEY


def compare_versions(
    changes: DataFrame, before: int, after: int | None = None
) -> DataFrame:
    """Return the symbol-days whose rows differ between two versions. `after` defaults to the latest version.

    Each result has a `status` (added, deleted or changed), plus the row count and maximum move in both versions.
    Changes that were reverted between the two versions are not reported.
    """
    versions = {"before": before, "after": after}
    min_version = before if after is None else min(before, after)
    affected = filter_affected_changes(
        changes, col("version") > min_version, SYMBOL_DAY_KEY
    )
    row_counts = affected.groupBy(*row_columns(changes)).agg(
        *(
            count_copies_at_version(version).alias(side)
            for side, version in versions.items()
        )
    )
    daily_stats = row_counts.groupBy(*SYMBOL_DAY_KEY).agg(
        bool_or(col("before") != col("after")).alias("differs"),
        *(F.sum(side).alias(f"rows_{side}") for side in versions),
        *(
            F.max(when(col(side) > 0, col(MOVE_COLUMN))).alias(f"move_{side}")
            for side in versions
        ),
    )
    status = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "deleted")
        .otherwise("changed")
    )
    return daily_stats.filter("differs").select(
        *SYMBOL_DAY_KEY,
        status.alias("status"),
        "rows_before",
        "rows_after",
        "move_before",
        "move_after",
    )


def compute_row_lifetimes(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each distinct row once per contiguous range of versions in which it exists.

    `from_version` is the inclusive start. `to_version` is the first version without the row, and `ended_by` is that
    version's operation; both are null if the row still exists.
    """
    columns = row_columns(changes)
    is_present = col("copies") > 0
    was_present = col("copies_before") > 0
    transitions = _count_copies_by_version(changes, commits).filter(
        is_present != was_present
    )
    next_transition = lead("version").over(
        Window.partitionBy(*columns).orderBy("version")
    )
    end_commits = commits.select(
        col("version").alias("to_version"), col("operation").alias("ended_by")
    )
    return (
        LookupTable(end_commits, ["to_version"])
        .join(
            transitions.withColumn("to_version", next_transition).filter(is_present),
            "left",
        )
        .select(
            *columns, col("version").alias("from_version"), "to_version", "ended_by"
        )
    )


def count_screen_by_version(
    changes: DataFrame, commits: DataFrame, threshold: float = SCREEN_THRESHOLD
) -> DataFrame:
    """Count the total rows, and the rows and distinct symbols that pass the screen, at every version.

    The three counts are cumulative sums of per-version deltas, so no snapshot has to be reconstructed.
    """
    row_delta = col("copies") - col("copies_before")
    symbol_deltas = (
        _count_copies_by_version(changes, commits)
        .groupBy("name", "version")
        .agg(
            F.sum(row_delta).alias("table_rows"),
            F.sum(when(passes_screen(threshold), row_delta).otherwise(0)).alias(
                "screen_rows"
            ),
        )
    )
    running_hits = F.sum("screen_rows").over(
        Window.partitionBy("name").orderBy("version")
    )
    membership_delta = (running_hits > 0).cast("int") - (
        running_hits - col("screen_rows") > 0
    ).cast("int")
    count_columns = ["table_rows", "screen_rows", "screen_symbols"]
    version_deltas = (
        symbol_deltas.withColumn(
            "screen_symbols", when(isnotnull("name"), membership_delta)
        )
        .groupBy("version")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return (
        commits.select("version", "operation")
        .join(version_deltas, "version", "left")
        .fillna(0, count_columns)
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("version"))
                for name in count_columns
            }
        )
    )


def _count_copies_by_version(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Count each distinct row before (`copies_before`) and after (`copies`) every version that affected it."""
    columns = row_columns(changes)
    running_total = F.sum("net").over(Window.partitionBy(*columns).orderBy("version"))
    return (
        filter_committed_changes(changes, commits)
        .groupBy(*columns, "version")
        .agg(F.sum(change_weight()).alias("net"))
        .withColumn("balance", running_total)
        .select(
            *columns,
            "version",
            greatest("balance", lit(0)).alias("copies"),
            greatest(col("balance") - col("net"), lit(0)).alias("copies_before"),
        )
    )
