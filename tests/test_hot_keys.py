"""Tests for operators that mitigate data skew from hot keys, large groups and heavily replicated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, median

from barlake.operators.daily import aggregate_daily_moves
from barlake.operators.lookup import LookupTable
from barlake.operators.ordering import clamp_for_median, add_global_row_number
from barlake.operators.rolling import compute_rolling_trends
from barlake.operators.versions import COPIES_PER_CHUNK, repeat_rows
from barlake.schemas import GOLD_SCHEMA
from tests.helpers import (
    INF,
    NAN,
    NO_AQE_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    make_timestamp,
    day,
    make_df,
    make_gold_df,
    partition_sizes,
    get_physical_plan,
    collect_rows,
    settings,
    collect_plan_metrics,
)


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_lookup_join_matches_null_safe_join(spark, limit):
    entries = [
        ("hot", make_timestamp(1), 1),
        ("hot", make_timestamp(1), 2),
        (None, None, 3),
        ("unused", make_timestamp(2), 4),
    ]
    rows = [("hot", make_timestamp(1))] * 40 + [
        (None, None),
        ("hot", None),
        ("hot", make_timestamp(9)),
        ("rare", make_timestamp(1)),
    ]
    matched_rows = [
        (*row, entry[2]) for row in rows for entry in entries if entry[:2] == row
    ]
    expected = {
        "inner": matched_rows,
        "left": matched_rows + [(*row, None) for row in rows[-3:]],
        "left_semi": rows[:-3],
        "left_anti": rows[-3:],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup = LookupTable(
            make_df(spark, entries, "name string, timestamp timestamp, value int"),
            ["name", "timestamp"],
        )
        df = make_df(spark, rows, "name string, timestamp timestamp")
        for join_type, expected_rows in expected.items():
            assert_same_rows(lookup.join(df, join_type), expected_rows)
        flagged_df = LookupTable(
            lookup.entries.filter("value > 1"), lookup.keys
        ).find_in(df)
        assert_same_rows(
            flagged_df, [(*entry, entry[:2] in rows) for entry in entries[1:]]
        )


def test_lookup_can_raise_broadcast_threshold_but_not_enable_broadcasts(spark):
    lookups = [
        LookupTable(spark.range(1000), ["id"], broadcast_bytes)
        for broadcast_bytes in (8000, 32_000)
    ]
    for threshold, expected in {
        "10MB": [True, True],
        "1k": [False, True],
        "-1": [False, False],
    }.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert [lookup.is_small() for lookup in lookups] == expected


def test_lookup_distributes_hot_key_detected_via_same_keys(spark):
    skewed_df = spark.range(60_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        joined_df = LookupTable(spark.range(60_000).toDF("key"), ["key"]).join(
            skewed_df, same_keys=skewed_df.select("key")
        )
        sizes = partition_sizes(joined_df)
    assert sum(sizes) == 60_000 and max(sizes) < 20_000


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    df = spark.range(1_000_000).selectExpr("string(id) AS name")

    def get_join_plan(key_length: int) -> str:
        entries_df = spark.range(100).selectExpr(
            f"lpad(string(id), {key_length}, 'x') AS name"
        )
        return get_physical_plan(LookupTable(entries_df, ["name"]).join(df))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "_salt" not in get_join_plan(10)
        assert "_salt" in get_join_plan(10_000)


def test_large_lookup_distributes_hot_key_with_identical_rows(spark):
    skewed_df = spark.range(90_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(
        spark,
        {**NO_BROADCAST_CONF, **NO_AQE_CONF, "spark.sql.shuffle.partitions": "32"},
    ):
        sizes = partition_sizes(
            LookupTable(skewed_df.distinct(), ["key"]).join(skewed_df)
        )
    assert sum(sizes) == 90_000
    assert max(sizes) < 9_000


def test_global_row_numbers_are_ordered_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', string(hash(id))) AS text", "id"
    )
    with settings(spark, NO_AQE_CONF):
        numbered_df = add_global_row_number(skewed_df, ["text", "id"], "position")
        assert_same_rows(
            numbered_df,
            [
                (*row, position)
                for position, row in enumerate(sorted(collect_rows(skewed_df)), start=1)
            ],
        )
        assert max(partition_sizes(numbered_df)) < 750


def test_clamping_preserves_medians_and_bounds_cardinality(spark):
    rng = np.random.default_rng(0)
    groups = {
        "odd": rng.standard_cauchy(40_001),
        "even": np.sort(rng.normal(size=40_000)),
        "split": np.repeat([-1.0, 7.0], 5_000),
        None: rng.integers(5, size=2_000).astype(float),
        "two clouds": np.r_[rng.random(3_000), 1e6 + rng.random(3_000)],
        "wild": np.r_[rng.normal(size=5_000), 1e30, -1e200],
        "small": rng.normal(size=10),
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    clamped_groups = clamp_for_median(df, ["key"], ["x"], max_values=1_000).groupBy(
        "key"
    )
    expected = [
        (key, len(values), float(np.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        clamped_groups.agg(F.count("*"), median("x")), expected, tolerance=0
    )
    assert (
        max(count for _, count in collect_rows(clamped_groups.agg(count_distinct("x"))))
        <= 1_000
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copy_counts = {
        "many": 12 * COPIES_PER_CHUNK + 1,
        "one share": COPIES_PER_CHUNK,
        "once": 1,
    }
    repeated_df = repeat_rows(
        make_df(
            spark,
            [*copy_counts.items(), ("none", 0), ("owed", -2)],
            "row string, copies bigint",
        )
    )
    assert dict(collect_rows(repeated_df.groupBy("row").count())) == copy_counts
    assert max(partition_sizes(repeated_df)) <= copy_counts["many"] / 2


@pytest.mark.parametrize("flood", [0, 3000])
def test_rolling_trends_shuffle_regular_rows_once_and_preaggregate_hot_symbols(
    spark, flood
):
    regular_df = make_gold_df(spark, {f"S{i}": range(30) for i in range(200)})
    hot_df = make_df(
        spark,
        [("hot", make_timestamp(i % 20), 1.0, 1.0, 1.0) for i in range(flood)],
        GOLD_SCHEMA,
    ).coalesce(1)
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        trends_df = compute_rolling_trends(regular_df.union(hot_df))
        assert collect_plan_metrics(trends_df)["shuffled"] == 200 * 30 + (
            2 * 20 if flood else 0
        )
        assert_same_rows(
            trends_df.filter("name = 'hot'"),
            [("hot", day(19), 150.0, 150.0, 0.0, 0.0)] if flood else [],
        )


@pytest.mark.parametrize("hot_name", ["A", "other", None])
def test_daily_moves_handle_duplicate_and_invalid_rows_regardless_of_by_symbol(
    spark, hot_name
):
    moves = [
        ("A", make_timestamp(0), 1.0),
        ("A", make_timestamp(0), 1.0),
        ("A", make_timestamp(0, 23), 0.5),
        ("A", make_timestamp(1), -0.0),
        ("A", None, 1.0),
    ]
    moves += [
        ("a", make_timestamp(0), 3.0),
        ("", make_timestamp(0), 4.0),
        (None, make_timestamp(0), 1.0),
        ("A", make_timestamp(0), NAN),
        ("A", make_timestamp(2), INF),
    ]
    moves += [(hot_name, make_timestamp(3), None)] * 500
    gold_df = make_df(
        spark,
        [(name, timestamp, 1.0, 1.0, move) for name, timestamp, move in moves],
        GOLD_SCHEMA,
    )
    expected = [
        ("A", day(0), 2.5),
        ("A", day(1), 0.0),
        ("a", day(0), 3.0),
        ("", day(0), 4.0),
    ]
    for by_symbol in (False, True):
        assert_same_rows(
            aggregate_daily_moves(gold_df, by_symbol), expected, tolerance=0
        )
        assert aggregate_daily_moves(gold_df.limit(0), by_symbol).isEmpty()
