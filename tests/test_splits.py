"""Split adjustment on hand-made bars (all prices made up)."""

import pytest

from barscope.operators.splits import adjust_for_splits
from tests.rows import sessions

SCHEMA = "symbol string, date1 date, open double, high double, low double, close double, volume double, pctchange double"


def bars_of(spark, symbol, closes, changes):
    closes = [None if c is None else float(c) for c in closes]
    rows = [(symbol, d, c, c, c, c, 1000.0, pct) for d, c, pct in zip(sessions(len(closes)), closes, changes)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def adjusted(spark, closes, changes):
    rows = adjust_for_splits(bars_of(spark, "AAA", closes, changes)).orderBy("date1").collect()
    for r in rows:
        if r.close is not None:
            assert r.adj_close * r.adj_volume == pytest.approx(r.close * r.volume)
    return [r.adj_close for r in rows], [r.split for r in rows]


def test_two_splits_multiply(spark):
    closes, splits = adjusted(spark, [400.0, 404, 101, 102.01, 1020.1, 1020.1], [None, 1.0, 0.0, 1.0, 0.0, 0.0])
    assert closes == pytest.approx([1000, 1010, 1010, 1020.1, 1020.1, 1020.1])
    assert splits == [None, None, pytest.approx(0.25), None, pytest.approx(10), None]


def test_a_crash_or_one_wrong_close_is_no_split(spark):
    crash = [100.0, 100, 40, 41, 41]
    assert adjusted(spark, crash, [None, 0.0, -60.0, 2.5, 0.0]) == (crash, [None] * 5)
    wrong = [100.0, 100, 25, 100, 100]
    assert adjusted(spark, wrong, [None, 0.0, 0.0, 0.0, 0.0]) == (wrong, [None] * 5)


def test_bars_without_a_price_or_change(spark):
    closes, splits = adjusted(spark, [400.0, None, 0, 100, 100, 25], [None, None, 1.0, 0.0, 0.0, None])
    assert splits == [None, None, None, pytest.approx(0.25), None, None]
    assert closes == [100, None, 0, 100, 100, 25]
    assert adjusted(spark, [100.0, 50], [None, -100.0]) == ([100, 50], [None, None])
    assert adjust_for_splits(bars_of(spark, "AAA", [], [])).collect() == []
