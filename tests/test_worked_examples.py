"""Tests for named queries using small synthetic tables and hand-calculated results."""

import math
from itertools import count

import pytest

from barlake.plans.index import get_named_queries
from tests.awkward_tables import write_tables
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    make_timestamp,
    day,
    collect_rows,
    run_sql,
)

COMMITS = [
    (0, make_timestamp(0), "STREAMING UPDATE", None, 0),
    (73, make_timestamp(1), "DELETE", "x > 2", None),
    (80, make_timestamp(2), "MERGE", "name", None),
    (81, make_timestamp(3), "STREAMING UPDATE", None, 1),
]


def make_price_change_row(
    name: str | None,
    day_offset: int | None,
    change_pct: float | None,
    volume: float = 1.0,
) -> tuple:
    return (
        name,
        None if day_offset is None else make_timestamp(day_offset),
        1.0,
        volume,
        change_pct,
    )


def close(
    name: str | None, day_offset: int, price: float | None, delivery: int = 1
) -> tuple:
    return day(day_offset), 10.0, 11.0, 9.0, price, 1.0, name, delivery


CHANGES = [
    *[(0, "add", *make_price_change_row("A", 0, 3.0))] * 2,
    (0, "add", *make_price_change_row("B", 0, NAN)),
    (0, "add", *make_price_change_row("C", 0, 1.0)),
    (73, "remove", *make_price_change_row("B", 0, NAN)),
    (80, "add", *make_price_change_row("B", 0, NAN)),
    (80, "remove", *make_price_change_row("A", 0, 3.0)),
    (80, "add", *make_price_change_row("A", 0, 0.5)),
    (80, "remove", *make_price_change_row("C", 0, 1.0)),
    (99, "add", *make_price_change_row("never committed", 0, 9.0)),
]


@pytest.fixture
def run(spark, tmp_path):
    data_dirs = (tmp_path / str(i) for i in count())

    def run_query(query_name: str, **tables: list[tuple]):
        (data_dir := next(data_dirs)).mkdir()
        return get_named_queries()[query_name](spark, write_tables(tables, data_dir))

    return run_query


def test_symbol_trend(run):
    # A's points are (2, 1), (3, 3) and (4, 2), giving a slope of 0.5 and an R-squared of 0.25.
    gold = [
        make_price_change_row("A", 0, 1.0),
        make_price_change_row("A", 1, 3.0),
        make_price_change_row("A", 2, 2.0),
        make_price_change_row("A", 3, INF),
        make_price_change_row("A", None, 5.0),
    ]
    gold += [
        make_price_change_row("flat", 0, 0.1),
        make_price_change_row("flat", 9, 0.1),
        make_price_change_row("once", 0, 1.0),
        make_price_change_row("once", 0, 2.0),
        make_price_change_row(None, 0, 1.0),
    ]
    expected = [
        ("A", 3, 0.5, 0.5, 0.25),
        ("flat", 2, 0.0, 0.1, 1.0),
        ("once", 2, None, None, None),
    ]
    assert_same_rows(run("symbol_trend", gold_days=gold), expected)


def test_watchlist_trend_lines(run):
    points = [
        ("A", 0, 1.0, 1.5),
        ("A", 1, 3.0, 2.0),
        ("A", 2, 2.0, 2.5),
        ("A", 3, NAN, None),
        ("B", 0, 1.0, None),
    ]
    gold = [
        *(make_price_change_row(*point[:3]) for point in points),
        make_price_change_row("a", 0, 1.0),
    ]
    result = run(
        "watchlist_trend_lines", gold_days=gold, watchlist=[("A",), ("B",), ("absent",)]
    )
    assert_same_rows(
        result,
        [(name, make_timestamp(offset), *values) for name, offset, *values in points],
    )


@pytest.mark.parametrize("slope", [0.5, 5.0])
def test_trend_residual_outliers_detects_small_deviation_from_perfect_fit(run, slope):
    # Perturbing one of n points with leverage h gives a residual of (1 - h) * error, so its score is sqrt(n * (1 - h)).
    gold = [
        make_price_change_row("A", offset, slope * offset + 0.0001 * (offset == 100))
        for offset in range(250)
    ]
    leverage = 1 / 250 + (100 - 124.5) ** 2 / (250 * (250**2 - 1) / 12)
    ((name, timestamp, *_, score),) = collect_rows(
        run("trend_residual_outliers", gold_days=gold)
    )
    assert (name, timestamp, round(score, 3)) == ("A", make_timestamp(100), 15.776)
    assert score == pytest.approx(math.sqrt(250 * (1 - leverage)))


def test_rolling_move_trend(run):
    # Moves 0 to 19 on alternate days have a sample variance of 20 * 21 / 12. The last move is split across two rows.
    gold = [
        *(make_price_change_row("A", 2 * i, float(i)) for i in range(19)),
        make_price_change_row("A", 38, 9.0),
        make_price_change_row("A", 38, 10.0),
    ]
    gold += [make_price_change_row("flat", offset, 0.1) for offset in range(20)] + [
        make_price_change_row("short", offset, 1.0) for offset in range(19)
    ]
    expected = [
        ("A", day(38), 19.0, 9.5, math.sqrt(35), 0.5),
        ("flat", day(19), 0.1, 0.1, 0.0, 0.0),
    ]
    assert_same_rows(run("rolling_move_trend", gold_days=gold), expected)


def test_symbol_beta(run):
    # The three moves sum to three times the day offset, so the market move (their mean) equals the offset.
    coefficients = {"A": (4.0, 1.0), "B": (-1.0, 1.0), "flat": (0.0, -2.0)}
    gold = [
        make_price_change_row(name, offset, beta * offset + alpha)
        for name, (beta, alpha) in coefficients.items()
        for offset in range(30)
    ]
    expected = [
        ("A", 30, 4.0, 1.0, 1.0),
        ("B", 30, -1.0, 1.0, -1.0),
        ("flat", 30, 0.0, -2.0, None),
    ]
    assert_same_rows(run("symbol_beta", gold_days=gold), expected)


def test_max_drawdown(run):
    prices = [
        (0, 8.0),
        (1, 9.0),
        (1, 11.0),
        (2, 10.0),
        (3, 6.0),
        (4, 0.0),
        (5, 20.0),
        (6, 15.0),
    ]
    bars = [
        *(close("A", *price) for price in prices),
        close("rising", 2, 1.0),
        close("rising", 3, 2.0),
    ]
    expected = [("A", 40.0, day(1), day(3)), ("rising", 0.0, day(2), day(2))]
    assert_same_rows(run("max_drawdown", silver_bars=bars), expected)


def test_volume_spikes(run):
    # The median of 1 to 20 is 10.5. A spike must be strictly greater than three times the median.
    gold = [
        make_price_change_row(name, offset, 0.0, offset + 1.0)
        for name in "AB"
        for offset in range(20)
    ]
    gold += [
        make_price_change_row("A", 20, 0.0, 0.0),
        make_price_change_row("A", 25, 0.0, 42.0),
        make_price_change_row("B", 25, 0.0, 31.5),
    ]
    assert_same_rows(
        run("volume_spikes", gold_days=gold), [("A", day(25), 42.0, 10.5, 4.0)]
    )


def test_gold_preview(run):
    latest_rows = [
        make_price_change_row("B", 9, 1.0),
        make_price_change_row("a", 9, 1.0),
        make_price_change_row("a", 9, NAN),
        make_price_change_row("a", 9, None),
        make_price_change_row(None, 9, 1.0),
    ]
    gold = [
        make_price_change_row("A", None, 1.0),
        *[make_price_change_row("A", 1, 1.0)] * 16,
        *reversed(latest_rows),
    ]
    assert repr(collect_rows(run("gold_preview", gold_days=gold))) == repr(
        [*latest_rows, *[make_price_change_row("A", 1, 1.0)] * 15]
    )


def test_table_history(run):
    counts = [(4, 0, 4), (0, 1, 3), (2, 2, 2), (0, 0, 1)]
    expected = [
        (*commit, *commit_counts) for commit, commit_counts in zip(COMMITS, counts)
    ]
    assert_same_rows(
        run("table_history", gold_changes=CHANGES, gold_commits=COMMITS), expected
    )


def test_version_diff(run):
    expected = [
        ("A", make_timestamp(0), "changed", 2, 2, 3.0, 3.0),
        ("B", make_timestamp(0), "added", 0, 1, None, NAN),
        ("C", make_timestamp(0), "deleted", 1, 0, 1.0, None),
    ]
    assert_same_rows(
        run("version_diff", gold_changes=CHANGES, gold_commits=COMMITS), expected
    )


def test_gold_row_lifetimes(run):
    expected = [
        (*make_price_change_row("A", 0, 3.0), 0, None, None),
        (*make_price_change_row("A", 0, 0.5), 80, None, None),
        (*make_price_change_row("B", 0, NAN), 0, 73, "DELETE"),
        (*make_price_change_row("B", 0, NAN), 80, None, None),
        (*make_price_change_row("C", 0, 1.0), 0, 80, "MERGE"),
    ]
    assert_same_rows(
        run("gold_row_lifetimes", gold_changes=CHANGES, gold_commits=COMMITS), expected
    )


def test_screen_by_version(run):
    expected = [(0, 4, 3, 2), (73, 3, 2, 1), (80, 3, 2, 2), (81, 3, 2, 2)]
    assert_same_rows(
        run("screen_by_version", gold_changes=CHANGES, gold_commits=COMMITS).drop(
            "operation"
        ),
        expected,
    )


def test_late_bar_settlement(run):
    bars = [
        close("A", 1, 9.0),
        close("A", 2, 9.0),
        close("A", 1, 8.0, delivery=2),
        close(None, 0, 5.0, delivery=2),
    ]
    expected = [
        ("A", make_timestamp(1), 2.0, 2.0, 30.0),
        (None, make_timestamp(0), 2.0, 1.0, 50.0),
    ]
    assert_same_rows(run("late_bar_settlement", silver_bars=bars), expected)


def test_slipped_closes(run):
    bars = [
        close("tenfold", 0, 95.0),
        close("hundredth", 0, 0.1),
        close("sound", 0, 11.0),
        close("wild", 0, 40.0),
    ]
    expected = [
        ("tenfold", day(0), 95.0, 10.0, -850.0, 5.0),
        ("hundredth", day(0), 0.1, 0.01, 99.0, 0.0),
    ]
    assert_same_rows(run("slipped_closes", silver_bars=bars), expected)


def test_symbol_name_variants(run):
    bars = [
        close(name, 0, 1.0)
        for name in ("AB", "AB", "AB", "ab", "ab", "AB ", "ＡＢ", "ABC", None)
    ]
    expected = [("ab", 2, "AB", 3), ("AB ", 1, "AB", 3), ("ＡＢ", 1, "AB", 3)]
    assert_same_rows(run("symbol_name_variants", bronze_bars=bars), expected)


def test_price_indicators(run):
    # One gain of 351 and then a loss of 351 * 13 / 14 make the average loss equal to the average gain.
    prices = [100.0] * 14 + [451.0, 451.0 - 351 * 13 / 14]
    bars = [close("A", 2 * i, price) for i, price in enumerate(prices)]
    bars += [close("A", 1, 0.0), close("A", 3, NAN)]
    bars += [
        close("flat", offset, 0.1)
        for offset in range(16)
        for _ in range(1 + offset % 3)
    ]
    result = run("price_indicators", silver_bars=bars)
    row_14, row_15, row_16 = collect_rows(result.filter("name = 'A'").orderBy("date"))[
        13:
    ]
    assert row_14 == ("A", day(26), 100.0, 100.0, 100.0, None)
    assert row_15[2:] == pytest.approx(
        (451, 100 + 351 * 2 / 13, 100 + 351 * 2 / 27, 100)
    )
    assert row_16[-1] == pytest.approx(50)
    assert (
        collect_rows(result.filter("name = 'flat'").select("rsi_14")) == [(None,)] * 16
    )


def test_price_indicators_match_iterative_reference_implementation(spark, any_dir):
    valid_predicate = (
        "name IS NOT NULL AND date IS NOT NULL AND isfinite(close) AND close > 0"
    )
    daily_closes = run_sql(
        f"SELECT name, date, avg(close) FROM silver_bars WHERE {valid_predicate} GROUP BY ALL ORDER BY ALL",
        any_dir,
    )
    expected = []
    for name, date, price in collect_rows(daily_closes):
        if not expected or expected[-1][0] != name:
            num_changes = 0
            avg_gain = 0.0
            avg_loss = 0.0
            prev_price = price
            fast_ema = price
            slow_ema = price
        prev_weight = 14 if num_changes <= 14 else 13
        avg_gain = (prev_weight * avg_gain + max(price - prev_price, 0)) / 14
        avg_loss = (prev_weight * avg_loss + max(prev_price - price, 0)) / 14
        fast_ema = fast_ema + 2 / 13 * (price - fast_ema)
        slow_ema = slow_ema + 2 / 27 * (price - slow_ema)
        rsi = (
            100 * avg_gain / (avg_gain + avg_loss)
            if num_changes >= 14 and avg_gain + avg_loss
            else None
        )
        expected.append((name, date, price, fast_ema, slow_ema, rsi))
        num_changes, prev_price = num_changes + 1, price
    assert_same_rows(get_named_queries()["price_indicators"](spark, any_dir), expected)
