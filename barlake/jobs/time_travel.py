"""Table history jobs: time travel, version audits, reverts and history compaction."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, create_map, lit, when

from barlake.operators import versions
from barlake.operators.screens import SCREEN_THRESHOLD, mark_screen, passes_screen
from barlake.reporting import report, report_history
from barlake.schemas import SYMBOL_DAY_KEY
from barlake.sources.commits import COMPACTED_BATCHES_SCHEMA
from barlake.sources.versioned import VersionedTable


def inspect_version(
    changes_df: DataFrame,
    commits_df: DataFrame,
    version: int,
    threshold: float = SCREEN_THRESHOLD,
    history_path: str | None = None,
) -> DataFrame:
    """Report the history and the commit for `version`, and return that version's snapshot with an `on_screen` flag."""
    versions.require_version(commits_df, version)
    report_history(commits_df, version, history_path)
    return mark_screen(
        versions.snapshot(
            versions.filter_committed_changes(changes_df, commits_df), version
        ),
        threshold,
    )


def audit_versions(
    table: VersionedTable,
    version_numbers: Sequence[int],
    threshold: float = SCREEN_THRESHOLD,
) -> DataFrame:
    """Return the history of the given versions, with `table_rows` and `screen_rows` counted by reading each snapshot.

    To audit every version of a long history in a single pass, use `operators.audit.count_screen_by_version`.
    """

    def count_rows(version: int) -> DataFrame:
        return table.read(version).agg(
            lit(version).cast("long").alias("version"),
            count("*").alias("table_rows"),
            count_if(passes_screen(threshold)).alias("screen_rows"),
        )

    return table.history().join(
        reduce(DataFrame.unionByName, map(count_rows, version_numbers)), "version"
    )


def revert_version(
    gold: VersionedTable, version: int, conflicts_path: str | None = None
) -> DataFrame:
    """Revert one version of gold by symbol and day, and report the symbol-days that conflict with later versions.

    Returns the resulting table with a `status` for each symbol-day: `reverted`, `conflict` or `kept`.
    """
    commit, statuses = gold.revert(version, SYMBOL_DAY_KEY)
    report(
        "Symbol-days that were changed again",
        statuses.entries.filter("status = 'conflict'"),
        conflicts_path,
    )
    return statuses.join(gold.read(commit.version), "left").fillna(
        versions.KEPT, "status"
    )


def compact_history(
    changes_df: DataFrame, commits_df: DataFrame, min_version: int, output_path: str
) -> VersionedTable:
    """Write a copy of a history with older versions compacted into `min_version`, its earliest readable version."""
    versions.require_version(commits_df, min_version)
    compacted_changes_df = versions.fold_history(
        versions.filter_committed_changes(changes_df, commits_df), min_version
    )
    retained_commits_df = commits_df.filter(col("version") >= min_version)
    return VersionedTable.from_history(
        output_path, compacted_changes_df, retained_commits_df
    )


def compact_table_history(
    table: VersionedTable, min_version: int, output_path: str
) -> VersionedTable:
    """Run `compact_history` on a table. Its streaming writers can resume on the copy without duplicating batches."""
    last_batch_ids = create_map(
        *(lit(value) for entry in table.last_batches().items() for value in entry)
    )
    compacted_batches = when(
        col("version") == min_version,
        last_batch_ids.cast(COMPACTED_BATCHES_SCHEMA[0].dataType),
    )
    return compact_history(
        table.changes(),
        table.history().withColumn(COMPACTED_BATCHES_SCHEMA[0].name, compacted_batches),
        min_version,
        output_path,
    )
