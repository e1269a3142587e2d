"""Half-hour bars from polls that arrive late, twice or in conflict."""

import datetime as dt
import shutil
from pathlib import Path

from barscope.streaming.intraday import read_intraday_bars, start_intraday_stream
from tests.rows import D, us_frame, us_row

DAY = dt.datetime(2024, 3, 4)


def poll(minute, close, volume, symbol="AAA", day=DAY):
    return us_row(symbol, "20240304", close, volume=volume, loaded=day + dt.timedelta(hours=14, minutes=minute))


def test_late_polls_and_a_batch_run_again(spark, tmp_out):
    landing, root = f"{tmp_out}/landing", f"{tmp_out}/run"
    batches = [
        [us_row("AAA", "bad", 1), poll(0, 9, 9, day=DAY + dt.timedelta(days=1))],  # no poll yet
        [poll(0, 10, 100), poll(29, 12, 300), poll(31, 11, 250), poll(31, 11, 250), poll(5, 7, 8, "BBB")],
        [poll(10, 15, 200), poll(45, None, 900), poll(65, 13, 700), poll(66, 1, 1), poll(66, 2, 1), poll(5, 7, 9, "BBB")],
    ]
    for rows in batches:
        us_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        start_intraday_stream(spark, landing, "nyse", root).awaitTermination()
    at = lambda minute: DAY + dt.timedelta(hours=14, minutes=minute)
    want = [(at(0), 10, 15, 10, 12, 300, 3), (at(30), 11, 11, 11, 11, -50, 1), (at(60), 13, 13, 13, 13, 450, 1)]
    columns = ["symbol", "window_start", "open", "high", "low", "close", "volume", "polls"]
    result = lambda: sorted(map(tuple, read_intraday_bars(spark, root, "nyse").select(columns).collect()))
    expected = [("AAA", start, *map(D, numbers), n) for start, *numbers, n in want]
    assert result() == expected
    # the last batch is run again, as after a stop before its end
    shutil.rmtree(f"{root}/bars/batch_id=2")
    for name in ("2", ".2.crc"):
        Path(root, "checkpoint", "commits", name).unlink(missing_ok=True)
    start_intraday_stream(spark, landing, "nyse", root).awaitTermination()
    assert result() == expected
