"""Physical plan tests: predicate pushdown, column pruning, shuffle counts and disallowed operators."""

import re

import pytest

from barlake.operators.lookup import LookupTable
from barlake.operators.repair import repair_bars
from barlake.plans.index import get_named_queries
from barlake.schemas import SYMBOL_DAY_KEY
from barlake.sources.catalog import load
from tests.helpers import make_timestamp, make_df, get_physical_plan

QUERIES = get_named_queries()

EXPECTED_SHUFFLES = {
    "bar_metrics": 0,
    "bar_rule_violations": 0,
    "gold_preview": 0,
    "gold_threshold_screen": 0,
    "history_lookup": 0,
    "missing_value_flags": 0,
    "bronze_fall_screen": 1,
    "gold_daily": 1,
    "repair_audit": 1,
    "symbol_trend": 1,
    "trend_shift_after_delete": 1,
    "volume_precision_loss": 1,
    "active_symbols_approx": 2,
    "duplicate_bars": 2,
    "gold_period_rollup": 2,
    "gold_row_lifetimes": 2,
    "max_drawdown": 2,
    "move_quantiles_approx": 2,
    "rolling_move_trend": 2,
    "top_movers_daily": 2,
    "version_diff": 2,
    "volume_spikes": 2,
    "heavy_symbols_approx": 3,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loop_joins(
    spark, data_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    if shuffles:
        first_shuffle_child = plan.rpartition(" Exchange ")[2].splitlines()[1]
        assert "Aggregate" in first_shuffle_child


def test_repair_is_a_single_projection(spark, data_dir):
    plan = get_physical_plan(repair_bars(load(spark, data_dir, "bronze_bars")))
    assert plan.count("Project") == 1 and "Exchange" not in plan


def test_watchlist_filter_is_pushed_down_and_columns_are_pruned(spark, data_dir):
    plan = get_physical_plan(QUERIES["watchlist_trend_lines"](spark, data_dir))
    assert "PushedFilters: [In(name" in plan
    assert (
        "ReadSchema: struct<name:string,timestamp:timestamp,delta_total_percents:double>"
        in plan
    )


def test_time_travel_does_not_read_later_versions(spark, data_dir):
    assert "LessThanOrEqual(version,73)" in get_physical_plan(
        QUERIES["gold_time_travel"](spark, data_dir)
    )


def test_lookup_time_range_is_pushed_down(spark, data_dir):
    lookup = LookupTable(
        make_df(
            spark,
            [("A", make_timestamp(3)), ("B", make_timestamp(5))],
            "name string, timestamp timestamp",
        ),
        SYMBOL_DAY_KEY,
    )
    assert "GreaterThanOrEqual(timestamp" in get_physical_plan(
        lookup.join(load(spark, data_dir, "gold_days"))
    )


def test_daily_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, data_dir
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES["top_movers_daily"](spark, data_dir)),
    )
