"""Breadth histories: each row equals the single-date breadth of that session."""

import os

from pyspark.sql import functions as F

from barscope.plans import breadth


def _rows_by_date(df):
    return {r["date1"]: tuple(r)[2:] for r in df.collect()}


def test_india_history_rows_equal_single_date_breadth(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    hist = breadth.india_breadth_history(spark, folder)
    assert hist.columns == ["market", "date1", "total", "above10", "above20", "above50"]
    bse = _rows_by_date(hist.filter(F.col("market") == "bse"))
    days = sorted(bse)
    # first and last session, one in the middle, and the busiest session
    busiest = max(days, key=lambda d: bse[d][0])
    for day in {days[0], days[len(days) // 2], days[-1], busiest}:
        one = breadth.india_market_breadth(spark, folder, "bse", day).collect()[0]
        assert tuple(one)[2:] == bse[day], day


def test_india_history_has_one_row_per_market_and_session(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    hist = breadth.india_breadth_history(spark, folder)
    assert hist.groupBy("market", "date1").count().filter("count > 1").count() == 0
    assert set(r.market for r in hist.select("market").distinct().collect()) <= {"bse", "nse"}
