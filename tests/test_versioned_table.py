"""Tests for versioned table commits, time travel and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StringType

from barlake.jobs.maintenance import delete_where
from barlake.jobs.time_travel import compact_table_history, inspect_version
from barlake.operators import merge, versions
from barlake.operators.merge import MergeMatch, delete
from barlake.operators.versions import DELETE, MERGE, UnknownVersion
from barlake.schemas import (
    GOLD_SCHEMA,
    MOVE_COLUMN,
    SYMBOL_KEY,
    SYMBOL_DAY_KEY,
    struct,
    merge_schemas,
)
from barlake.sources.catalog import TABLE_SCHEMAS, load
from barlake.sources.commits import StreamBatch
from barlake.sources.files import FileSystem
from barlake.sources.versioned import ConcurrentCorrection, VersionedTable
from tests.helpers import (
    NAN,
    NO_AQE_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    make_timestamp,
    make_df,
    collect_rows,
    settings,
    unreadable,
    with_read_counter,
    collect_plan_metrics,
)


def row(name: str | None, move: float | None = 1.0) -> tuple:
    return name, make_timestamp(0), 1.0, 1.0, move


def append(table: VersionedTable, rows: list[tuple], batch: StreamBatch | None = None):
    return table.append(make_df(table.spark, rows, GOLD_SCHEMA).coalesce(1), batch)


def test_table_without_commits_is_empty(gold):
    assert gold.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in GOLD_SCHEMA
    ]
    assert gold.read().isEmpty() and gold.history().isEmpty()


@pytest.mark.parametrize("version", [-1, 1])
def test_unknown_version_raises(gold, version):
    append(gold, [row("A")])
    for operation in (
        gold.read,
        gold.restore,
        lambda v: inspect_version(gold.changes(), gold.history(), v),
    ):
        with pytest.raises(UnknownVersion):
            operation(version)


@pytest.mark.parametrize("saves_snapshots", [False, True])
def test_every_version_matches_in_memory_model(spark, gold, saves_snapshots):
    new_rows = [
        row(name, move)
        for name in ("A", "B", "C", None)
        for move in (1.0, 1.0, NAN, None)
    ]
    expected, states = [], []
    for name in "AB":
        append(gold, new_rows)
        states.append(expected := expected + new_rows)
        source = make_df(spark, [row("C", None), row(f"new {name}")], GOLD_SCHEMA)
        gold.correct(
            MERGE,
            lambda df, source=source: MergeMatch(
                df, source, SYMBOL_KEY, [MOVE_COLUMN]
            ).upsert(),
        )
        states.append(
            expected := [row("C", None) if r[0] == "C" else r for r in expected]
            + [row(f"new {name}")]
        )
        delete_where(gold, f"name = '{name}'")
        states.append(expected := [r for r in expected if r[0] != name])
        if saves_snapshots:
            gold.save_snapshot()
    gold.restore(1)
    states.append(states[1])
    for version, state in enumerate(states):
        assert_same_rows(gold.read(version), state)
    row_count_deltas = (
        gold.history().orderBy("version").selectExpr("rows_inserted - rows_deleted")
    )
    assert list(
        accumulate(delta for (delta,) in collect_rows(row_count_deltas))
    ) == list(map(len, states))


def populate_year_of_rows(table: VersionedTable) -> list[tuple]:
    rows = [
        (f"S{offset % 10}", make_timestamp(offset), 1.0, 1.0, float(offset))
        for offset in range(360)
    ]
    append(table, rows)
    return rows


def test_read_after_delete_scans_unchanged_partitions_once_without_shuffle(spark, gold):
    with settings(
        spark, {"spark.sql.parquet.outputTimestampType": "INT96", **NO_AQE_CONF}
    ):
        rows = populate_year_of_rows(gold)
        delete_where(gold, f"{MOVE_COLUMN} = 40")
        assert (
            gold.changes(after=0).count() == 1
            and not Path(gold.path, "_snapshots").exists()
        )
        assert_same_rows(gold.read(), rows[:40] + rows[41:])
        metrics = collect_plan_metrics(gold.read())
    assert (metrics["scanned"], metrics["shuffled"]) == (360 + 1, 28 + 1)


def make_bulk_rows_df(spark, num_rows: int):
    single_day_df = make_df(
        spark, [(make_timestamp(0), 1.0, 1.0, 1.0)], GOLD_SCHEMA[1:]
    )
    return (
        spark.range(num_rows)
        .selectExpr("string(id) AS name")
        .crossJoin(broadcast(single_day_df))
    )


def test_read_of_large_corrected_partition_shuffles_few_rows(spark, gold):
    edge_case_rows = [(None, make_timestamp(0), None, NAN, 7.0)] * 2 + [
        ("twice", make_timestamp(0), NAN, None, 8.0)
    ] * 2
    gold.append(
        make_bulk_rows_df(spark, 120_000).union(
            make_df(spark, edge_case_rows, GOLD_SCHEMA)
        )
    )
    delete_where(gold, f"name LIKE '%000' OR {MOVE_COLUMN} = 7")
    append(gold, edge_case_rows[:1])
    with settings(spark, NO_AQE_CONF):
        assert collect_plan_metrics(gold.read())["shuffled"] < 3000
    assert_same_rows(
        gold.read().filter(f"{MOVE_COLUMN} > 1 OR name LIKE '%000'"), edge_case_rows[1:]
    )
    assert gold.read().count() == 120_000 - 119 + 3


def test_apply_removes_prefilters_large_deletes_without_counting_adds(spark):
    num_removes = versions.MAX_UNFILTERED_CHANGES + 1
    expected = [row(None, NAN), row(None, NAN), row("0")]
    added_df, adds_read = with_read_counter(
        make_bulk_rows_df(spark, num_removes).union(
            make_df(spark, expected, GOLD_SCHEMA)
        )
    )
    result = versions.apply_removes(
        merge.build_replacement_changes(
            make_bulk_rows_df(spark, num_removes), added_df
        ),
        num_removes,
    )
    assert adds_read.value == 0
    assert_same_rows(result, expected)


def test_non_broadcast_merge_shuffles_few_unmatched_rows(spark):
    updates = [
        (str(i), make_timestamp(0), NAN, None, 2.0) for i in range(0, 20_000, 100)
    ]
    match = MergeMatch(
        make_bulk_rows_df(spark, 20_000),
        make_df(spark, updates, GOLD_SCHEMA),
        SYMBOL_DAY_KEY,
        ["max_range", "volume_sum"],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **NO_AQE_CONF}):
        with patch.object(
            merge, "materialize", wraps=merge.materialize
        ) as materialize_spy:
            pairs = match.pairs().select(
                *SYMBOL_DAY_KEY, "new_max_range", "new_volume_sum"
            )
        assert (
            400
            <= collect_plan_metrics(materialize_spy.call_args.args[0].select("*"))[
                "shuffled"
            ]
            < 1000
        )
    assert_same_rows(pairs, [update[:4] for update in updates])


def test_merge_reads_target_once_and_writes_only_changed_rows(spark, gold):
    populate_year_of_rows(gold)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = make_df(spark, [row("S1"), row("new")], GOLD_SCHEMA)
    gold.correct(
        MERGE,
        lambda df: MergeMatch(
            df.mapInArrow(count_rows, GOLD_SCHEMA), source, SYMBOL_KEY, [MOVE_COLUMN]
        ).upsert(),
    )
    assert rows_read.value == 360
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(gold.path).rglob("*.parquet")
        )
        == 360 + 2 * 36 + 1
    )


@pytest.mark.parametrize("copies", [0, 1, 50])
def test_non_broadcast_merge_reads_target_once(spark, copies):
    rows = [row("A"), row("A", NAN), row("B"), row("C"), row(None)] * copies
    source = [
        row("A", None),
        row("B", 2.0),
        row("B", 2.0),
        row(None, 3.0),
        row("new", 4.0),
    ]
    target, rows_read = with_read_counter(make_df(spark, rows, GOLD_SCHEMA))
    match = MergeMatch(
        target, make_df(spark, source, GOLD_SCHEMA), SYMBOL_KEY, [MOVE_COLUMN]
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            match.pairs(), [(*row("A"), None), (*row("A", NAN), None)] * copies
        )
        assert_same_rows(
            match.ambiguous().drop("source_rows"), source[1:3] if copies else []
        )
        assert_same_rows(match.unmatched(), source[3:] if copies else source)
    assert rows_read.value == len(rows)


def test_restore_reads_only_changed_partitions_and_shuffles_only_changed_rows(
    spark, gold
):
    rows = populate_year_of_rows(gold)
    delete_where(gold, f"{MOVE_COLUMN} = 40")
    with settings(spark, NO_AQE_CONF):
        assert (
            collect_plan_metrics(versions.diff_since_version(gold.changes(), 0))[
                "shuffled"
            ]
            <= 2
        )
    with unreadable(
        file
        for file in Path(gold.path).rglob("*.parquet")
        if "202202" not in file.parent.name
    ):
        gold.restore(0)
    assert_same_rows(gold.read(), rows)


def test_changes_returns_only_later_versions_in_long_history(spark, tmp_path):
    version_numbers = [0, 8, 9, 10, 11, 19, 20, 99, 100, 109, 190, 1000]
    changes = make_df(
        spark,
        [(version, "add", *row("A")) for version in version_numbers],
        TABLE_SCHEMAS["gold_changes"],
    )
    commits = make_df(
        spark,
        [(version, make_timestamp(0), "WRITE") for version in version_numbers],
        TABLE_SCHEMAS["gold_commits"],
    )
    table = VersionedTable.from_history(str(tmp_path / "table"), changes, commits)
    for after in version_numbers:
        assert_same_rows(
            table.changes(after=after).select("version"),
            [(v,) for v in version_numbers if v > after],
        )


def test_revert_preserves_later_commits_and_reports_all_conflicts(spark, gold):
    append(gold, [row(name) for name in "ABCD"])
    source = make_df(spark, [row(name, 9.0) for name in "ABCE"], GOLD_SCHEMA)
    gold.correct(
        MERGE, lambda df: MergeMatch(df, source, SYMBOL_KEY, [MOVE_COLUMN]).upsert()
    )
    append(gold, [row("B", 5.0), row("F")])
    delete_where(gold, "name = 'C'")
    _, statuses = gold.revert(1, SYMBOL_DAY_KEY)
    expected = {"A": "reverted", "B": "conflict", "C": "conflict", "E": "reverted"}
    assert dict(collect_rows(statuses.entries.select("name", "status"))) == expected
    assert_same_rows(
        gold.read(), [row("A"), row("B", 9.0), row("B", 5.0), row("D"), row("F")]
    )


def test_nondeterministic_delete_predicate_loses_no_rows(gold):
    rows = [row(f"S{i}") for i in range(200)]
    append(gold, rows)
    delete_where(gold, "xxhash64(name, current_timestamp()) > 0")
    assert_same_rows(
        gold.changes(after=0).select(GOLD_SCHEMA.names).union(gold.read()), rows
    )


def test_read_snapshot_is_isolated_from_later_commits(gold):
    append(gold, [row("A")])
    snapshot_df = gold.read()
    delete_where(gold, "true")
    append(gold, [row("B")])
    assert_same_rows(snapshot_df, [row("A")])


def test_read_includes_commits_from_other_writers(spark, gold):
    append(gold, [row("A")])
    assert gold.newest_version() == 0
    for name in "BC":
        append(VersionedTable(spark, gold.path), [row(name)])
    assert_same_rows(gold.read(), map(row, "ABC"))


def test_failed_write_leaves_no_orphan_files(spark, gold):
    append(gold, [row("A")])
    with pytest.raises(PySparkException):
        gold.append(
            spark.range(8, numPartitions=1).selectExpr(
                "if(id = 7, raise_error('broken'), 'B') AS name"
            )
        )
    assert [path.name for path in Path(gold.path).iterdir()] == ["version=0"]


def test_batch_commits_are_idempotent_per_stream(gold):
    assert append(gold, [row("A")], StreamBatch("one", 0))
    assert append(gold, [row("B")], StreamBatch("other", 0))
    assert (
        append(VersionedTable(gold.spark, gold.path), [row("A")], StreamBatch("one", 0))
        is None
    )
    assert (
        gold.correct(
            DELETE, lambda df: delete(df, lit(True)), batch=StreamBatch("one", 0)
        )
        is None
    )
    assert_same_rows(gold.read(), [row("A"), row("B")])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, gold):
    append(gold, [row("A"), row("B")])
    delete_where(gold, "name = 'B'")
    evolved_table = VersionedTable(
        spark, gold.path, merge_schemas(GOLD_SCHEMA, struct(venue=StringType()))
    )
    evolved_table.append(make_df(spark, [("X", "C")], "venue string, name string"))
    assert_same_rows(
        VersionedTable.open(spark, gold.path).read(),
        [(*row("A"), None), ("C", *[None] * 4, "X")],
    )
    with pytest.raises(TypeError, match="venue"):
        evolved_table.append(make_df(spark, [(1,)], "venue int"))
    with pytest.raises(TypeError, match="declared"):
        gold.append(make_df(spark, [("X",)], "venue string"))


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    for trial in range(20):
        staging_dirs = [tmp_path / f"_{trial}-{writer}" for writer in range(8)]
        for staging_dir in staging_dirs:
            staging_dir.mkdir()
            (staging_dir / "data").write_text(staging_dir.name)
        target = tmp_path / f"target-{trial}"
        with ThreadPoolExecutor(len(staging_dirs)) as pool:
            published = list(
                pool.map(
                    fs.publish,
                    map(str, staging_dirs),
                    [str(target)] * len(staging_dirs),
                )
            )
        assert sum(published) == 1
        assert (target / "data").read_text() == staging_dirs[published.index(True)].name
        assert [
            not (staging_dir / "data").exists() for staging_dir in staging_dirs
        ] == published


def test_concurrent_appends_get_distinct_versions(gold):
    rows = [row(f"S{i}") for i in range(8)]
    with ThreadPoolExecutor(len(rows)) as pool:
        commits = list(pool.map(lambda r: append(gold, [r]), rows))
    assert sorted(commit.version for commit in commits) == list(range(8))
    assert_same_rows(gold.read(), rows)


def test_correction_preserves_concurrently_appended_rows(gold):
    append(gold, [row("A"), row("B")])

    def delete_with_concurrent_append(df):
        append(gold, [row("A"), row("C")])
        return delete(df, col("name") == "A")

    commit = gold.correct(DELETE, delete_with_concurrent_append)
    assert (commit.version, commit.read_version, commit.rows_deleted) == (2, 0, 1)
    assert_same_rows(gold.read(), [row("A"), row("B"), row("C")])


def test_conflicting_correction_raises_and_leaves_data_unchanged(gold):
    append(gold, [row("A")])

    def delete_with_concurrent_correction(df):
        delete_where(gold, "false")
        return delete(df, lit(True))

    with pytest.raises(ConcurrentCorrection):
        gold.correct(DELETE, delete_with_concurrent_correction)
    assert_same_rows(gold.read(), [row("A")])


def test_restore_of_copied_table_preserves_history_and_ignores_uncommitted_writes(
    spark, awkward_dir, tmp_path
):
    changes = load(spark, awkward_dir, "gold_changes")
    commits = load(spark, awkward_dir, "gold_commits")
    table = VersionedTable.from_history(str(tmp_path / "copy"), changes, commits)
    restore_version = table.restore(73).version
    assert not changes.filter(col("version") == restore_version).isEmpty()
    for version, source_version in {40: 40, 95: 95, restore_version: 73}.items():
        assert_same_rows(
            table.read(version),
            versions.snapshot(
                versions.filter_committed_changes(changes, commits), source_version
            ),
        )
    with pytest.raises(FileExistsError):
        VersionedTable.from_history(table.path, changes, commits)


def test_history_compaction_preserves_later_versions_and_stream_progress(
    gold, tmp_path
):
    append(gold, [row("A"), row("A"), row("B")], StreamBatch("stream", 0))
    delete_where(gold, "name = 'B'")
    delete_where(gold, "name = 'A'")
    compacted = compact_table_history(gold, 1, str(tmp_path / "kept"))
    assert_same_rows(
        compacted.history().select("version", "rows_inserted", "rows_deleted"),
        [(1, 2, 0), (2, 0, 2)],
    )
    assert_same_rows(
        compacted.history().select("committed_at"),
        gold.history().filter("version > 0").select("committed_at"),
    )
    for version in (1, 2):
        assert_same_rows(compacted.read(version), gold.read(version))
    with pytest.raises(UnknownVersion):
        compacted.read(0)
    assert append(compacted, [row("A")], StreamBatch("stream", 0)) is None
