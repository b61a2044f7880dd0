"""Queries on the history of a versioned gold table, stored as `gold_changes` and `gold_commits`."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barlake.jobs.time_travel import compact_history, revert_version, inspect_version
from barlake.operators import audit, versions
from barlake.operators.screens import SCREEN_THRESHOLD, screen
from barlake.plans import shared_sql as sql
from barlake.schemas import CHANGE_SCHEMA, GOLD_SCHEMA
from barlake.sources.catalog import load
from barlake.sources.versioned import VersionedTable
from barlake.workspace import new_scratch_path

# Default versions and timestamp for the time travel queries.
PAST_VERSION = 73
MISTAKEN_VERSION = 94
PAST_MOMENT = dt.datetime(2023, 3, 15, 12, tzinfo=dt.UTC)

COMMITS = "(SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM gold_commits)"
COMMITTED_CHANGES = """(
    SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp)
    FROM gold_changes SEMI JOIN gold_commits USING (version)
)"""
NEWEST_VERSION = "(SELECT max(version) FROM gold_commits)"

# The distinct rows in each version's snapshot, with their occurrence counts.
EVERY_VERSION = f"""(
    SELECT at_commit.version, {sql.GOLD_COLUMNS},
           count(*) FILTER (change_type = 'add') - count(*) FILTER (change_type = 'remove') AS copies
    FROM gold_commits AS at_commit JOIN {COMMITTED_CHANGES} AS made ON made.version <= at_commit.version
    GROUP BY ALL
    HAVING copies > 0
)"""


def _snapshot_sql(version: int | str) -> str:
    changes_sql = (
        f"SELECT {sql.GOLD_COLUMNS} FROM {COMMITTED_CHANGES} WHERE version <= {version}"
    )
    return f"({changes_sql} AND change_type = 'add' EXCEPT ALL {changes_sql} AND change_type = 'remove')"


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "gold_changes"), load(spark, data_dir, "gold_commits")


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's current rows. Writes that never committed do not count."""
    return versions.snapshot(
        versions.filter_committed_changes(*_history(spark, data_dir))
    )


SNAPSHOT_LATEST_SQL = f"SELECT * FROM {_snapshot_sql(NEWEST_VERSION)}"


def gold_time_travel(
    spark: SparkSession,
    data_dir: str,
    version: int = PAST_VERSION,
    threshold: float = SCREEN_THRESHOLD,
) -> DataFrame:
    """Return the snapshot as of `version`, flagging the rows that pass the screen."""
    return inspect_version(
        *_history(spark, data_dir),
        version,
        threshold,
        new_scratch_path(spark, "history"),
    )


GOLD_TIME_TRAVEL_SQL = (
    f"SELECT *, {sql.ON_SCREEN} AS on_screen FROM {_snapshot_sql(PAST_VERSION)}"
)


def screen_as_of_time(
    spark: SparkSession, data_dir: str, moment: dt.datetime = PAST_MOMENT
) -> DataFrame:
    """Return the screen results as of a timestamp, or no rows if it precedes the first commit."""
    changes_df, commits_df = _history(spark, data_dir)
    version = lit(versions.version_at_time(commits_df, moment)).cast("long")
    snapshot_df = versions.snapshot(
        versions.filter_committed_changes(changes_df, commits_df).filter(
            col("version") <= version
        )
    )
    return screen(snapshot_df).withColumn("as_of_version", version)


VERSION_THEN = f"(SELECT max(version) FROM gold_commits WHERE committed_at <= TIMESTAMPTZ '{PAST_MOMENT}')"
SCREEN_AS_OF_TIME_SQL = f"""
SELECT *, {VERSION_THEN} AS as_of_version FROM {_snapshot_sql(VERSION_THEN)} WHERE {sql.ON_SCREEN}
"""


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version with its operation and the number of rows it added and removed."""
    return versions.list_history(*_history(spark, data_dir))


TABLE_HISTORY_SQL = f"""
SELECT *,
       (SELECT count(*) FROM gold_changes WHERE version = listed.version AND change_type = 'add') AS rows_added,
       (SELECT count(*) FROM gold_changes WHERE version = listed.version AND change_type = 'remove') AS rows_removed,
       row_number() OVER (ORDER BY version DESC) AS position
FROM {COMMITS} AS listed
"""


def history_lookup(
    spark: SparkSession, data_dir: str, version: int = PAST_VERSION
) -> DataFrame:
    """Return the commit record for `version`, with the time it was superseded."""
    return versions.look_up_commit(load(spark, data_dir, "gold_commits"), version)


HISTORY_LOOKUP_SQL = f"""
SELECT *, lead(committed_at) OVER (ORDER BY version) AS replaced_at FROM {COMMITS} QUALIFY version = {PAST_VERSION}
"""


def version_diff(
    spark: SparkSession, data_dir: str, version: int = PAST_VERSION
) -> DataFrame:
    """Return the symbol-days added, deleted or changed between `version` and the latest version."""
    return audit.compare_versions(
        versions.filter_committed_changes(*_history(spark, data_dir)), version
    )


VERSION_DIFF_SQL = f"""
WITH past AS {_snapshot_sql(PAST_VERSION)}, present AS {_snapshot_sql(NEWEST_VERSION)},
differing AS ((FROM past EXCEPT ALL FROM present) UNION ALL (FROM present EXCEPT ALL FROM past)),
sides AS (SELECT *, 'past' AS side FROM past UNION ALL SELECT *, 'present' FROM present
          UNION ALL SELECT *, 'differing' FROM differing)
SELECT name, timestamp,
       CASE WHEN NOT bool_or(side = 'past') THEN 'added' WHEN NOT bool_or(side = 'present') THEN 'deleted'
            ELSE 'changed' END AS status,
       count(*) FILTER (side = 'past') AS rows_before, count(*) FILTER (side = 'present') AS rows_after,
       max(delta_total_percents) FILTER (side = 'past') AS move_before,
       max(delta_total_percents) FILTER (side = 'present') AS move_after
FROM sides
GROUP BY name, timestamp
HAVING bool_or(side = 'differing')
"""


def restore_version(
    spark: SparkSession, data_dir: str, version: int = PAST_VERSION
) -> DataFrame:
    """Restore a scratch copy of the table to `version` and return the restore commit's changes."""
    table = VersionedTable.from_history(
        new_scratch_path(spark, "gold"), *_history(spark, data_dir)
    )
    commit = table.restore(version)
    changes_df = table.changes(after=commit.read_version).filter(
        col("change_action") != versions.SETTLED
    )
    return changes_df.select("change_type", *GOLD_SCHEMA.names)


RESTORE_VERSION_SQL = f"""
WITH past AS {_snapshot_sql(PAST_VERSION)}, present AS {_snapshot_sql(NEWEST_VERSION)}
SELECT 'add' AS change_type, * FROM (FROM past EXCEPT ALL FROM present)
UNION ALL SELECT 'remove', * FROM (FROM present EXCEPT ALL FROM past)
"""


def gold_revert_commit(
    spark: SparkSession, data_dir: str, version: int = MISTAKEN_VERSION
) -> DataFrame:
    """Revert one commit in a scratch copy, keeping later commits, and return the table with each day's status."""
    table = VersionedTable.from_history(
        new_scratch_path(spark, "gold"), *_history(spark, data_dir)
    )
    return revert_version(table, version, new_scratch_path(spark, "conflicts"))


GOLD_REVERT_COMMIT_SQL = f"""
WITH earlier AS {_snapshot_sql(MISTAKEN_VERSION - 1)}, mistaken AS {_snapshot_sql(MISTAKEN_VERSION)},
present AS {_snapshot_sql(NEWEST_VERSION)},
changed_then AS ((FROM earlier EXCEPT ALL FROM mistaken) UNION ALL (FROM mistaken EXCEPT ALL FROM earlier)),
changed_since AS ((FROM present EXCEPT ALL FROM mistaken) UNION ALL (FROM mistaken EXCEPT ALL FROM present)),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM changed_then
            WHERE name IS NOT DISTINCT FROM held.name AND timestamp IS NOT DISTINCT FROM held.timestamp
        ) THEN 'kept'
        WHEN EXISTS (
            FROM changed_since
            WHERE name IS NOT DISTINCT FROM held.name AND timestamp IS NOT DISTINCT FROM held.timestamp
        ) THEN 'conflict'
        ELSE 'reverted' END AS status
    FROM (SELECT *, true AS is_earlier FROM earlier UNION ALL SELECT *, false FROM present) AS held
)
SELECT {sql.GOLD_COLUMNS}, status FROM judged WHERE is_earlier = (status = 'reverted')
"""


def history_retention(
    spark: SparkSession, data_dir: str, oldest_kept: int = PAST_VERSION
) -> DataFrame:
    """Write the history with old versions compacted into one base version and return the new change log."""
    table = compact_history(
        *_history(spark, data_dir), oldest_kept, new_scratch_path(spark, "gold")
    )
    return table.changes().select(*CHANGE_SCHEMA.names, *GOLD_SCHEMA.names)


HISTORY_RETENTION_SQL = f"""
SELECT {PAST_VERSION}::BIGINT AS version, 'add' AS change_type, * FROM {_snapshot_sql(PAST_VERSION)}
UNION ALL SELECT * FROM {COMMITTED_CHANGES} WHERE version > {PAST_VERSION}
"""


def gold_row_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with each row's valid version range and the operation that removed it."""
    return audit.compute_row_lifetimes(*_history(spark, data_dir))


GOLD_ROW_LIFETIMES_SQL = f"""
WITH numbered AS (SELECT version, operation, row_number() OVER (ORDER BY version) AS nth FROM gold_commits),
runs AS (
    SELECT {sql.GOLD_COLUMNS}, min(version) AS from_version, max(nth) + 1 AS nth
    FROM (
        SELECT *, nth - row_number() OVER (PARTITION BY {sql.GOLD_COLUMNS} ORDER BY nth) AS run
        FROM {EVERY_VERSION} JOIN numbered USING (version)
    )
    GROUP BY {sql.GOLD_COLUMNS}, run
)
SELECT {sql.GOLD_COLUMNS}, from_version, version AS to_version, operation AS ended_by
FROM runs LEFT JOIN numbered USING (nth)
"""


def screen_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the table and of its 2 percent screen at every version."""
    return audit.count_screen_by_version(*_history(spark, data_dir))


SCREEN_BY_VERSION_SQL = f"""
SELECT version, operation, coalesce(sum(copies), 0)::BIGINT AS table_rows,
       coalesce(sum(copies) FILTER ({sql.ON_SCREEN}), 0)::BIGINT AS screen_rows,
       count(DISTINCT name) FILTER ({sql.ON_SCREEN}) AS screen_symbols
FROM gold_commits LEFT JOIN {EVERY_VERSION} USING (version)
GROUP BY version, operation
"""
