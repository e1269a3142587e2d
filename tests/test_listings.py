"""Missing sessions and linked listings over small made-up bars."""

import datetime as dt

from barscope.plans.listings import linked_listings, missing_runs

DAY = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9)]


def test_runs_of_missing_sessions(spark):
    bars = [("ALL", d) for d in DAY] + [("GAP", DAY[i]) for i in (1, 4, 6)] + [("ONE", DAY[3])]
    got = missing_runs(spark.createDataFrame(bars, "symbol string, date1 date")).collect()
    assert sorted(map(tuple, got)) == [("GAP", DAY[2], DAY[3], 2), ("GAP", DAY[5], DAY[5], 1)]


def test_listings_are_linked_through_changed_isins(spark):
    bars = [
        ("bse", "A", "I9", DAY[0]), ("bse", "A", "I5", DAY[1]), ("nse", "B", "I5", DAY[0]), ("nse", "B", "I7", DAY[2]),
        ("bse", "C", "I7", DAY[3]), ("bse", "C", "I1", DAY[4]),
        # an equal symbol, empty text and NULL link nothing
        ("nse", "A", None, DAY[0]), ("nse", "D", "", DAY[0]), ("bse", "D", "", DAY[1]),
    ]
    got = linked_listings(spark.createDataFrame(bars, "market string, symbol string, isin string, date1 date")).collect()
    assert {(r.market, r.symbol): (r.company, r.listings, r.first_session, r.last_session) for r in got} == {
        ("bse", "A"): ("I1", 3, DAY[0], DAY[1]), ("nse", "B"): ("I1", 3, DAY[0], DAY[2]), ("bse", "C"): ("I1", 3, DAY[3], DAY[4]),
        ("nse", "A"): (None, 1, DAY[0], DAY[0]), ("nse", "D"): (None, 1, DAY[0], DAY[0]), ("bse", "D"): (None, 1, DAY[1], DAY[1]),
    }
