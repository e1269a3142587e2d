"""Trades and narrow bases on hand-made bars (all prices made up)."""

import pytest
from pyspark.sql import functions as F

from barscope.plans.bases import unbroken_runs, ways_out
from barscope.plans.trades import one_at_a_time, possible_trades
from tests.rows import d, sessions

DAYS = sessions(40)


def trades_of(spark, bars):
    """(signal, buy, sell) as places of bars given as (open, close, picked)."""
    rows = [("AAA", day, d(o), d(c), True, p) for day, (o, c, p) in zip(DAYS, bars)]
    ind = spark.createDataFrame(rows, "symbol string, date1 date, open decimal(38,18), close decimal(38,18), liquid boolean, picked boolean")
    made = one_at_a_time(possible_trades(ind.repartition(3), {"list": F.col("picked")})).orderBy("signal_date").collect()
    place = {day: i for i, day in enumerate(DAYS)} | {None: None}
    return [(place[r.signal_date], place[r.buy_date], place[r.sell_date]) for r in made]


def test_a_pick_is_passed_over_until_the_selling_bar(spark):
    up, down = (10, 20, False), (10, 1, False)
    pick = (10, 20, True)
    assert trades_of(spark, [up, pick, pick, down, pick, up, up]) == [(1, 2, 4), (4, 5, None)]


def test_bars_without_an_open_or_close_trade_nothing(spark):
    up, pick = (10, 20, False), (10, 20, True)
    assert trades_of(spark, [up, pick, (0, 1, False), (None, 20, False), up, (10, None, False), (10, 1, None), (0, 20, True), up]) == [(1, 4, 8)]
    assert trades_of(spark, [up, pick, (None, 20, True)]) == []
    assert trades_of(spark, [up, pick, (10, 1, True), (0, 1, True)]) == [(1, 2, None)]


@pytest.mark.parametrize("after, outcome", [([11, 13], "up"), ([None, 9], "down"), ([10, 12], "open"), ([], "open")])
def test_first_close_beyond_the_base_decides(spark, after, outcome):
    closes = [50, 11, 10, 12, *after]
    rows = [("AAA", day, d(c), 1 <= i <= 3, i == 1) for i, (day, c) in enumerate(zip(DAYS, closes))]
    bars = spark.createDataFrame(rows, "symbol string, date1 date, close decimal(38,18), narrow boolean, pick boolean").repartition(3)
    (base,) = ways_out(unbroken_runs(bars, F.col("narrow"), F.col("pick"), 3), bars).collect()
    assert (base.base_start, base.base_end, base.bars, base.top, base.bottom) == (DAYS[1], DAYS[3], 3, 12, 10)
    assert (base.outcome, base.left_on) == (outcome, None if outcome == "open" else DAYS[5])
    assert unbroken_runs(bars, F.col("narrow"), F.col("pick"), 4).collect() == []
    assert unbroken_runs(bars, F.col("narrow"), ~F.col("pick"), 3).collect() == []
