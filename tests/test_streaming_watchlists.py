"""Watch-lists kept by a stream against lists worked out from all loads at once."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from barscope.operators.cleaning import clean_bars
from barscope.operators.indicators import indicators
from barscope.plans.jobs import us_lists
from barscope.sources.bars import normalize
from barscope.sources.schemas import value_columns
from barscope.streaming.watchlists import latest_rows, read_watchlists, start_watchlist_streams
from tests.rows import sessions, us_frame, us_row

DAYS = sessions(420)
AS_OF = DAYS[400]


def bar(symbol, i, close, later=0):
    loaded = dt.datetime.combine(DAYS[i], dt.time(21)) + dt.timedelta(days=later)
    return us_row(symbol, DAYS[i].strftime("%Y%m%d"), close, volume=10**6, loaded=loaded)


def rising(i):
    return 30 + (i % 40) * (1 + i / 100)


def test_early_late_and_intraday_loads(spark, tmp_out):
    # SLOW trades every third session, so that its frames reach back beyond the usual months; GONE has no bar on the day
    first = [bar("AAA", i, rising(i)) for i in range(396)] + [bar("SLOW", i, rising(i)) for i in range(1, 396, 3)]
    first += [bar("GONE", i, rising(i)) for i in range(390)]
    second = [bar(s, i, 190) for s in ("AAA", "NEW") for i in range(396, 402)] + [bar("SLOW", 400, 200)]
    third = [bar("AAA", 400, 20, later=2), bar("SLOW", 1, 1, later=800), bar("GONE", 389, 1, later=60)]
    for rows in (first, second, third):
        us_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_out}/landing")
        for query in start_watchlist_streams(spark, {"nyse": f"{tmp_out}/landing"}, "nyse", f"{tmp_out}/run", as_of=AS_OF):
            query.awaitTermination()
    bars = clean_bars(normalize(us_frame(spark, first + second + third), "nyse"), value_columns(True))
    snapshot = indicators(bars, "nyse").where((F.col("date1") == AS_OF) & F.col("liquid"))
    want = {(name, r.label) for name, df in us_lists(snapshot, "nyse").items() for r in df.collect()}
    got = [tuple(r) for r in read_watchlists(spark, f"{tmp_out}/run", "nyse").collect()]
    assert want and sorted(got) == sorted(want)


def test_rows_that_another_exchange_is_still_writing_count_as_none(spark, tmp_out):
    Path(tmp_out, "nse", "rows", "batch_id=0", "_temporary").mkdir(parents=True)
    assert latest_rows(spark, str(tmp_out), "nse").isEmpty()
