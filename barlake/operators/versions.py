"""Queries on a versioned table, represented by a change log DataFrame and a commit log DataFrame.

`changes` holds the rows that each `version` added or removed, marked by `change_type`; an update is one of each.
`commits` holds one row per committed version. A snapshot holds one copy of a row for each add in excess of its
removes up to that version. Rows are compared on all columns with null-safe, NaN-safe equality, so no key is needed.

Functions that do not also take `commits` expect only committed versions in `changes`; see `filter_committed_changes`.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barlake.operators.lookup import LookupTable, get_shuffle_partitions
from barlake.operators.sieve import LIGHT_PAGES, BitmapFilter
from barlake.schemas import COMMIT_SCHEMA
from barlake.workspace import materialize

ADD, REMOVE = "add", "remove"

# Row-level actions, recorded in the optional `change_action` column.
APPENDED = "appended"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"
# An external change log may have more removes than adds for a row. Adds with this action only offset that deficit.
SETTLED = "settled"

# Operation names in the commit history. Appends do not depend on the table's contents.
WRITE = "WRITE"
STREAMING_UPDATE = "STREAMING UPDATE"
DELETE = "DELETE"
MERGE = "MERGE"
RESTORE = "RESTORE"
REVERT = "REVERT"
APPEND_OPERATIONS = (WRITE, STREAMING_UPDATE)

CHANGE_METADATA_COLUMNS = ("version", "change_type", "change_action")

# Maximum number of copies of one row to generate without splitting the work across tasks.
COPIES_PER_CHUNK = 50_000

# Up to this many changes, aggregating them all is cheaper than the extra jobs a bitmap filter needs.
MAX_UNFILTERED_CHANGES = 100_000


class UnknownVersion(LookupError):
    """The version was never committed, or is no longer kept."""


def row_schema(changes: DataFrame) -> StructType:
    """Return the table schema without the change metadata columns."""
    return StructType(
        [field for field in changes.schema if field.name not in CHANGE_METADATA_COLUMNS]
    )


def row_columns(changes: DataFrame) -> list[str]:
    """Return the names of the table's data columns."""
    return row_schema(changes).names


def as_changes(df: DataFrame, change_type: str, action: str) -> DataFrame:
    """Tag rows with a change type and action so they can be committed."""
    return df.select(
        lit(change_type).alias("change_type"), lit(action).alias("change_action"), "*"
    )


def change_weight() -> Column:
    """Return 1 for an add, -1 for a remove and 0 otherwise."""
    return expr(
        f"CASE change_type WHEN '{ADD}' THEN 1 WHEN '{REMOVE}' THEN -1 ELSE 0 END"
    )


def count_copies_at_version(version: int | None = None) -> Column:
    """Aggregate a distinct row's changes into its number of copies at a version (default: latest)."""
    weight = (
        change_weight()
        if version is None
        else when(col("version") <= version, change_weight())
    )
    return greatest(F.sum(weight), lit(0))


def filter_committed_changes(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep the changes whose version is in `commits`, dropping those from aborted writes.

    Versions are usually contiguous, in which case a pushed-down range filter replaces the join.
    """
    min_version, max_version, count = commits.agg(
        F.min("version"), F.max("version"), F.count("*")
    ).first()
    if count and max_version - min_version + 1 == count:
        return changes.filter(col("version").between(min_version, max_version))
    return LookupTable(commits.select("version"), ["version"]).join(
        changes, "left_semi"
    )


def require_version(commits: DataFrame, version: int) -> None:
    """Raise if the version is not committed, so that a typo does not silently resolve to another version."""
    if commits.filter(col("version") == version).isEmpty():
        raise UnknownVersion(f"version {version} is not in the table's history")


def version_at_time(commits: DataFrame, as_of: dt.datetime) -> int | None:
    """Return the highest version committed at or before `as_of`, if any. Naive datetimes are treated as UTC."""
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.UTC)
    return commits.filter(col("committed_at") <= as_of).agg(F.max("version")).first()[0]


def snapshot(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Return the table at a version (default: latest). Filters on the result are pushed down to the `changes` scan."""
    if version is not None:
        changes = changes.filter(col("version") <= version)
    return repeat_rows(
        changes.groupBy(*row_columns(changes)).agg(
            count_copies_at_version().alias("copies")
        )
    )


def apply_removes(changes: DataFrame, estimated_removes: int) -> DataFrame:
    """Compute the latest `snapshot`. On large inputs, most rows that were never removed skip the shuffle."""
    if (
        estimated_removes <= MAX_UNFILTERED_CHANGES
        and changes.count() <= MAX_UNFILTERED_CHANGES
    ):
        return snapshot(changes)
    columns = row_columns(changes)
    change_type = col("change_type")
    remove_filter = BitmapFilter(
        changes.filter(change_type == REMOVE), estimated_removes, LIGHT_PAGES, columns
    )
    unaffected = remove_filter.passed(changes.filter(change_type == ADD))
    return unaffected.select(columns).unionByName(
        snapshot(remove_filter.caught(changes))
    )


def filter_affected_changes(
    changes: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Keep the changes that match, on `columns`, a change satisfying `condition`, to avoid shuffling the rest.

    Matching is by hash, so a few false-positive keys may be included, each with all of its changes.
    """
    hashed = changes.withColumn("_hash", xxhash64(*columns))
    return (
        LookupTable(hashed.filter(condition).select("_hash").distinct(), ["_hash"])
        .join(hashed, "left_semi")
        .drop("_hash")
    )


def repeat_rows(row_counts: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and drop that column.

    Rows with very high counts are split into chunks and repartitioned across tasks. Other rows are not reshuffled.
    """
    copies = col("copies")
    unchunked = row_counts.filter(copies.between(1, COPIES_PER_CHUNK))
    chunked = (
        row_counts.filter(copies > COPIES_PER_CHUNK)
        .withColumn(
            "written", explode(sequence(lit(0), copies - 1, lit(COPIES_PER_CHUNK)))
        )
        .repartition(
            get_shuffle_partitions(row_counts.sparkSession),
            "written",
            *row_counts.columns,
        )
        .withColumn("copies", least(copies - col("written"), lit(COPIES_PER_CHUNK)))
        .drop("written")
    )
    exploded_copies = explode(array_repeat(lit(True), copies.cast("int")))
    return (
        unchunked.unionByName(chunked)
        .withColumn("copies", exploded_copies)
        .drop("copies")
    )


def list_history(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """List every commit with its added and removed row counts. `position` ranks the commits newest first."""
    counts = changes.groupBy("version").agg(
        count_if(col("change_type") == ADD).alias("rows_added"),
        count_if(col("change_type") == REMOVE).alias("rows_removed"),
    )
    return (
        commits.select(COMMIT_SCHEMA.names)
        .join(counts, "version", "left")
        .fillna(0, ["rows_added", "rows_removed"])
        .withColumn(
            "position", row_number().over(Window.orderBy(desc("version"))).cast("long")
        )
    )


def look_up_commit(commits: DataFrame, version: int) -> DataFrame:
    """Return a version's commit row, if any, with `replaced_at` set to the next version's commit time."""
    with_successor = (
        commits.filter(col("version") >= version).orderBy("version").limit(2)
    )
    replaced_at = lead("committed_at").over(Window.orderBy("version"))
    return with_successor.withColumn("replaced_at", replaced_at).filter(
        col("version") == version
    )


def diff_since_version(changes: DataFrame, version: int) -> DataFrame:
    """Return each distinct row changed after a version, with its count then (`wanted`) and net adds now (`balance`)."""
    columns = row_columns(changes)
    grouped = filter_affected_changes(
        changes, col("version") > version, columns
    ).groupBy(*columns)
    return grouped.agg(
        count_copies_at_version(version).alias("wanted"),
        F.sum(change_weight()).alias("balance"),
    )


def build_restore_changes(changes: DataFrame, version: int) -> DataFrame:
    """Build the minimal adds and removes that restore the table from its latest version to an earlier one."""
    return _diff_to_changes(materialize(diff_since_version(changes, version)))


def build_revert_changes(
    changes: DataFrame, version: int, keys: Sequence[str]
) -> tuple[DataFrame, LookupTable]:
    """Return the adds and removes that revert one version, and the `status` of each key that version changed.

    A key is `reverted` if its current rows still match that version. Otherwise it is a `conflict` and is left as is.
    """
    diff = materialize(
        filter_affected_changes(changes, col("version") == version, keys)
        .groupBy(*row_columns(changes))
        .agg(
            count_copies_at_version(version - 1).alias("wanted"),
            F.sum(change_weight()).alias("balance"),
            (
                count_copies_at_version(version) != count_copies_at_version(version - 1)
            ).alias("changed_then"),
            (count_copies_at_version(version) != count_copies_at_version()).alias(
                "changed_since"
            ),
        )
    )
    status = when(
        bool_or("changed_then"),
        when(bool_or("changed_since"), "conflict").otherwise("reverted"),
    )
    statuses = LookupTable(
        diff.groupBy(*keys).agg(status.alias("status")).dropna(subset="status"), keys
    )
    reverted = (
        statuses.join(diff)
        .filter("status = 'reverted'")
        .drop("status", "changed_then", "changed_since")
    )
    return _diff_to_changes(reverted), statuses


def _diff_to_changes(diff: DataFrame) -> DataFrame:
    """Build the changes that bring each distinct row from its net count (`balance`) to its target count (`wanted`)."""
    target_count = col("wanted")
    net_count = col("balance")
    count_delta = target_count - greatest(net_count, lit(0))
    change_specs = (
        (ADD, INSERTED, count_delta),
        (REMOVE, DELETED, -count_delta),
        (ADD, SETTLED, when(target_count > 0, -net_count)),
    )
    change_structs = (
        struct(
            lit(change_type).alias("change_type"),
            lit(action).alias("change_action"),
            copies.alias("copies"),
        )
        for change_type, action, copies in change_specs
    )
    return repeat_rows(
        diff.select(inline(array(*change_structs)), "*").drop("wanted", "balance")
    )


def fold_history(changes: DataFrame, base_version: int) -> DataFrame:
    """Compact all changes up to and including `base_version` into adds at that version. Later changes are unchanged."""
    base = snapshot(changes, base_version).select(
        lit(base_version).cast("long").alias("version"),
        lit(ADD).alias("change_type"),
        "*",
    )
    return base.unionByName(
        changes.filter(col("version") > base_version), allowMissingColumns=True
    )
