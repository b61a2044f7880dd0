"""A versioned table stored as plain Parquet, partitioned by `version`, `change_type` and month.

Each version's directory holds its added and removed rows and its commit record. It is written to a hidden staging
path and renamed into place, so commits are atomic for batch and streaming readers. Files are immutable, so every
earlier version stays readable.

A correction writes only the rows it changes. Month partitions that contain removes are merged on read by applying
the removes to potentially matching adds. All other months are simply scanned, relying on Spark's partition pruning.

Requires atomic directory renames, as provided by HDFS, POSIX and object stores with a hierarchical namespace.
"""

import datetime as dt
import json
import posixpath
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when, year
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

from barlake.functions.dates import utc_day
from barlake.operators import versions
from barlake.operators.lookup import LookupTable
from barlake.operators.versions import (
    ADD,
    APPENDED,
    APPEND_OPERATIONS,
    KEPT,
    REMOVE,
    UnknownVersion,
)
from barlake.schemas import CHANGE_SCHEMA, GOLD_SCHEMA, struct, merge_schemas
from barlake.sources.commits import (
    COMPACTED_BATCHES_SCHEMA,
    HISTORY_SCHEMA,
    Commit,
    StreamBatch,
    count_changes,
    build_history_rows,
)
from barlake.sources.files import FileSystem
from barlake.sources.tables import create_empty_df, table_schema

# Month of the table's first date or timestamp column, as yyyyMM (e.g. 202503), or 0 if that column is missing or null.
MONTH_COLUMN = "stored_month"
PARTITION_SCHEMA = merge_schemas(CHANGE_SCHEMA, struct(**{MONTH_COLUMN: IntegerType()}))
ACTION_SCHEMA = struct(change_action=StringType())

# The partition within each version that holds its commit record as JSON.
HISTORY_PARTITION = {"change_type": "commit", MONTH_COLUMN: 0}
HISTORY_FOLDER = "/".join(
    f"{name}={value}" for name, value in HISTORY_PARTITION.items()
)
DATA_FILE_OPTIONS = {"pathGlobFilter": "*.parquet"}

EMPTY_TABLE_VERSION = -1


class ConcurrentCorrection(RuntimeError):
    """Another correction changed the table after this one had read it. Nothing was committed."""


class VersionedTable:
    """A versioned table at `path`. To add a column, declare it in `schema`; it is null in existing rows.

    Streams may append while a correction runs, and the correction does not affect their new rows. If two corrections
    run concurrently, the second to commit fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = GOLD_SCHEMA
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = merge_schemas(schema)
        self._snapshots = f"{self.path}/_snapshots"
        self._files = FileSystem(spark, self.path)
        self._time = next(
            (
                field
                for field in schema
                if field.dataType in (DateType(), TimestampType())
            ),
            None,
        )
        self._newest_seen = EMPTY_TABLE_VERSION
        self._last_batches: dict[str, int] | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, base_schema: StructType = GOLD_SCHEMA
    ) -> "VersionedTable":
        """Open the table, extending `base_schema` with any other columns in its files. Reads every Parquet footer."""
        merged_schema = table_schema(
            spark,
            path,
            base_schema,
            without=[*PARTITION_SCHEMA.names, *ACTION_SCHEMA.names],
        )
        return cls(spark, path, merged_schema)

    @classmethod
    def from_history(
        cls, path: str, changes_df: DataFrame, commits_df: DataFrame
    ) -> "VersionedTable":
        """Atomically create a table from a full history, excluding changes from uncommitted versions."""
        table = cls(changes_df.sparkSession, path, versions.row_schema(changes_df))
        committed_df = LookupTable(
            commits_df.select("version", "operation"), ["version"]
        ).join(changes_df)
        if "change_action" not in changes_df.columns:
            was_appended = col("operation").isin(*APPEND_OPERATIONS) & (
                col("change_type") == ADD
            )
            committed_df = committed_df.withColumn(
                "change_action", when(was_appended, APPENDED)
            )
        history_df = build_history_rows(committed_df, commits_df).withColumns(
            {name: lit(value) for name, value in HISTORY_PARTITION.items()}
        )
        with table._files.staging(posixpath.dirname(table.path) or ".") as staging_root:
            staging_dir = f"{staging_root}/table"
            output_df = committed_df.drop("operation").withColumn(
                MONTH_COLUMN, table._month()
            )
            output_df.write.parquet(staging_dir, partitionBy=PARTITION_SCHEMA.names)
            writer = history_df.repartition(
                table.spark.sparkContext.defaultParallelism, "version"
            ).write.mode("append")
            writer.partitionBy(PARTITION_SCHEMA.names).json(
                staging_dir, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
            )
            if not table._files.publish(staging_dir, table.path):
                raise FileExistsError(f"{path} already exists")
        return table

    def newest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        # Streams call this every micro-batch, so list the directory once and then probe for consecutive versions.
        latest_version = self._newest_seen
        if latest_version == EMPTY_TABLE_VERSION:
            latest_version = max(
                self._files.partitions(self.path, "version"),
                default=EMPTY_TABLE_VERSION,
            )
        while self._files.exists(self._folder_of(latest_version + 1)):
            latest_version += 1
        self._newest_seen = latest_version
        return latest_version

    def has_versions(self) -> bool:
        """Whether anything has been committed."""
        return self.newest_version() != EMPTY_TABLE_VERSION

    def history(self) -> DataFrame:
        """Return one row per version, with its operation and row counts."""
        return self._history().select(HISTORY_SCHEMA.names)

    def last_batches(self) -> dict[str, int]:
        """Return each stream's last committed batch ID. The result is cached, as only that stream advances its ID."""
        if self._last_batches is None:
            history_df = self._history()
            batches_df = history_df.select("stream_id", "batch_id").union(
                history_df.select(explode("folded_batches"))
            )
            last_batches_df = batches_df.dropna().groupBy("stream_id").max("batch_id")
            self._last_batches = (
                dict(last_batches_df.collect()) if self.has_versions() else {}
            )
        return self._last_batches

    def has_batch(self, batch: StreamBatch | None) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, has been committed."""
        return batch is not None and batch.batch_id <= self.last_batches().get(
            batch.stream_id, batch.batch_id - 1
        )

    def changes(
        self, version: int | None = None, after: int = EMPTY_TABLE_VERSION
    ) -> DataFrame:
        """Return the adds and removes in the version range (`after`, `version`]. Defaults to all committed changes."""
        return self._stored(after, self._committed(version)).drop(MONTH_COLUMN)

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). Raise UnknownVersion if the version does not exist.

        If `near` is given and has the table's time column, only the partitions for its months are read.
        """
        return self._net(self._since_snapshot(self._committed(version), near=near))

    def read_with_actions(self, version: int) -> DataFrame:
        """Read the table as of `version`, with the `action` that version applied to each row (`kept` if none)."""
        action = expr(
            f"if(version = {version} AND change_type = '{ADD}', change_action, '{KEPT}')"
        )
        return self._net(
            self._since_snapshot(self._committed(version), version - 1).withColumn(
                "action", action
            )
        )

    def follow_changes(self) -> DataFrame:
        """Stream the change feed: the adds and removes of all existing and future versions."""
        self._files.make_folder(self.path)
        # Put partition columns last to match micro-batches. A stream started on an empty directory cannot infer them.
        changes_df = self.spark.readStream.schema(
            merge_schemas(ACTION_SCHEMA, self.schema, PARTITION_SCHEMA)
        ).parquet(self.path, **DATA_FILE_OPTIONS)
        return changes_df.select(*versions.CHANGE_METADATA_COLUMNS, *self.schema.names)

    def follow_appends(self, after: int = EMPTY_TABLE_VERSION) -> DataFrame:
        """Stream rows appended after the given version, each with its commit version. Ignores deletes and merges."""
        appended_df = self.follow_changes().filter(
            f"version > {after} AND change_action = '{APPENDED}'"
        )
        return appended_df.drop("change_type", "change_action")

    def append(self, df: DataFrame, batch: StreamBatch | None = None) -> Commit | None:
        """Append rows as one new version. Skip empty or already committed micro-batches and return None."""
        if self.has_batch(batch):
            return None
        operation = versions.STREAMING_UPDATE if batch else versions.WRITE
        return self._commit(
            versions.as_changes(df, ADD, APPENDED), batch, operation=operation
        )

    def correct(
        self,
        operation: str,
        compute_changes: Callable[[DataFrame], DataFrame],
        parameters: str | None = None,
        batch: StreamBatch | None = None,
        near: DataFrame | None = None,
    ) -> Commit | None:
        """Call `compute_changes` on the current rows, as returned by `read`, and commit the result as one new version.

        Return None without committing if a micro-batch has no changes or was already committed.
        """
        if self.has_batch(batch):
            return None
        latest_version = self.newest_version()
        changes_df = compute_changes(
            self._net(self._since_snapshot(latest_version, near=near))
        )
        return self._commit(
            changes_df,
            batch,
            latest_version,
            operation=operation,
            parameters=parameters,
        )

    def restore(self, version: int) -> Commit:
        """Commit a new version with the contents of an earlier one. Intermediate versions stay readable."""
        target_version = self._committed(version)
        latest_version = self.newest_version()
        change_log_df = self._since_snapshot(
            latest_version,
            target_version,
            near=self.changes(latest_version, target_version),
        ).drop(MONTH_COLUMN)
        changes_df = versions.build_restore_changes(change_log_df, target_version)
        return self._commit(
            changes_df,
            None,
            latest_version,
            operation=versions.RESTORE,
            parameters=f"version = {version}",
        )

    def revert(
        self, version: int, key_columns: Sequence[str]
    ) -> tuple[Commit, LookupTable]:
        """Revert one version, skipping keys that later versions changed. Return the commit and each key's `status`."""
        target_version = self._committed(version)
        latest_version = self.newest_version()
        change_log_df = self._since_snapshot(
            latest_version,
            target_version - 1,
            near=self.changes(target_version, target_version - 1).select(*key_columns),
        )
        changes_df, statuses = versions.build_revert_changes(
            change_log_df.drop(MONTH_COLUMN), target_version, key_columns
        )
        commit = self._commit(
            changes_df,
            None,
            latest_version,
            operation=versions.REVERT,
            parameters=f"version = {version}",
        )
        return commit, statuses

    def save_snapshot(self) -> None:
        """Materialize the current snapshot in evenly sized files as the starting point for later reads.

        This copies the whole table. Schedule it after a large correction or a few hundred small appends.
        """
        latest_version = self.newest_version()
        if self._last_snapshot(latest_version) != latest_version:
            with self._files.staging(self._snapshots) as staging_dir:
                snapshot_df = self.read(latest_version).withColumn(
                    MONTH_COLUMN, self._month()
                )
                snapshot_df.hint("rebalance", MONTH_COLUMN).write.parquet(
                    staging_dir, partitionBy=MONTH_COLUMN
                )
                self._files.publish(
                    staging_dir, f"{self._snapshots}/version={latest_version}"
                )

    def _commit(
        self,
        changes_df: DataFrame,
        batch: StreamBatch | None,
        read_version: int | None = None,
        **commit_fields,
    ) -> Commit | None:
        """Stage the changes once, then publish them under the next available version number."""
        if merge_schemas(self.schema, versions.row_schema(changes_df)) != self.schema:
            raise TypeError(
                f"{self.path} is declared with only the columns {', '.join(self.schema.names)}"
            )
        missing_fields = (
            field for field in self.schema if field.name not in changes_df.columns
        )
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        row_counts = Observation()
        output_df = (
            changes_df.withColumns(null_columns)
            .withColumn(MONTH_COLUMN, self._month())
            .observe(row_counts, *count_changes())
        )
        with self._files.staging(self.path) as staging_dir:
            output_df.write.parquet(
                staging_dir, partitionBy=["change_type", MONTH_COLUMN]
            )
            if batch and not any(row_counts.get.values()):
                return None
            commit_fields |= {
                **row_counts.get,
                **(batch._asdict() if batch else {}),
                "read_version": read_version,
            }
            for version in count(
                1 + (self.newest_version() if read_version is None else read_version)
            ):
                commit = Commit(
                    version, dt.datetime.now(dt.UTC).isoformat(), **commit_fields
                )
                self._files.write_text(
                    f"{staging_dir}/{HISTORY_FOLDER}/commit.json", commit.to_json()
                )
                if self._files.publish(staging_dir, self._folder_of(version)):
                    if batch:
                        self.last_batches()[batch.stream_id] = batch.batch_id
                    return commit
                if (
                    read_version is not None
                    and self._operation_of(version) not in APPEND_OPERATIONS
                ):
                    raise ConcurrentCorrection(
                        f"another correction became version {version} of {self.path} first"
                    )

    def _history(self) -> DataFrame:
        schema = merge_schemas(HISTORY_SCHEMA, COMPACTED_BATCHES_SCHEMA)
        latest_version = self.newest_version()
        if latest_version == EMPTY_TABLE_VERSION:
            return create_empty_df(self.spark, schema)
        return self.spark.read.json(self.path, schema, pathGlobFilter="*.json").filter(
            col("version") <= latest_version
        )

    def _folder_of(self, version: int | str) -> str:
        return f"{self.path}/version={version}"

    def _operation_of(self, version: int) -> str:
        (commit_path,) = self._files.matches(
            f"{self._folder_of(version)}/{HISTORY_FOLDER}/*.json"
        )
        return json.loads(self._files.read_text(commit_path))["operation"]

    def _committed(self, version: int | None) -> int:
        if version is None:
            return self.newest_version()
        if not self._files.exists(self._folder_of(version)):
            raise UnknownVersion(
                f"version {version} is not in the history of {self.path}"
            )
        return version

    def _month(self) -> Column:
        if self._time is None:
            return lit(0)
        day = (
            utc_day(self._time.name)
            if self._time.dataType == TimestampType()
            else col(self._time.name)
        )
        return coalesce(100 * year(day) + F.month(day), lit(0))

    def _stored(self, after: int, end_version: int) -> DataFrame:
        schema = merge_schemas(
            CHANGE_SCHEMA, ACTION_SCHEMA, self.schema, PARTITION_SCHEMA
        )
        if end_version <= after:
            return create_empty_df(self.spark, schema)
        # Use a glob so that Spark does not list the files of all earlier versions.
        read_path = (
            self.path
            if after == EMPTY_TABLE_VERSION
            else self._folder_of(_glob_greater_than(after))
        )
        changes_df = (
            self.spark.read.schema(schema)
            .options(basePath=self.path, **DATA_FILE_OPTIONS)
            .parquet(read_path)
        )
        return changes_df.filter(col("version") <= end_version).select(schema.names)

    def _last_snapshot(self, max_version: int) -> int:
        snapshot_versions = self._files.partitions(self._snapshots, "version")
        return max(
            (version for version in snapshot_versions if version <= max_version),
            default=EMPTY_TABLE_VERSION,
        )

    def _since_snapshot(
        self,
        version: int,
        max_base_version: int | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest snapshot at or before `max_base_version` as adds, plus later changes up to `version`."""
        base_version = self._last_snapshot(
            version if max_base_version is None else max_base_version
        )
        changes_df = self._stored(base_version, version)
        if base_version != EMPTY_TABLE_VERSION:
            schema = merge_schemas(self.schema, PARTITION_SCHEMA[-1:])
            snapshot_df = self.spark.read.schema(schema).parquet(
                f"{self._snapshots}/version={base_version}"
            )
            changes_df = changes_df.unionByName(
                versions.as_changes(snapshot_df, ADD, KEPT).withColumn(
                    "version", lit(base_version)
                )
            )
        if near is not None and self._time and self._time.name in near.columns:
            changes_df = changes_df.filter(
                col(MONTH_COLUMN).isin(_collect_months(near.select(self._month())))
            )
        return changes_df

    def _net(self, changes_df: DataFrame) -> DataFrame:
        removes_per_month = dict(
            changes_df.filter(col("change_type") == REMOVE)
            .groupBy(MONTH_COLUMN)
            .count()
            .collect()
        )
        month_has_removes = col(MONTH_COLUMN).isin(list(removes_per_month))
        append_only_df = changes_df.filter(
            ~month_has_removes & (col("change_type") == ADD)
        ).drop(MONTH_COLUMN, *versions.CHANGE_METADATA_COLUMNS)
        if not removes_per_month:
            return append_only_df
        return append_only_df.unionByName(
            versions.apply_removes(
                changes_df.filter(month_has_removes).drop(MONTH_COLUMN),
                sum(removes_per_month.values()),
            )
        )


def _collect_months(months_df: DataFrame) -> list[int]:
    """Collect the distinct months from a single-column DataFrame. The result is small: one value per calendar month."""
    return [month for (month,) in months_df.distinct().collect()]


def _glob_greater_than(number: int) -> str:
    """Build a glob for integers above `number`: those with more digits, or whose first differing digit is greater."""
    digits = str(number)
    same_length_patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return "{" + ",".join(["?" * len(digits) + "?*", *same_length_patterns]) + "}"
