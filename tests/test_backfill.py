import os

from barscope.plans.backfill import backfill_us_watchlists

START, END = "2024-06-03", "2024-08-30"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_same_at_once_in_pieces_and_after_a_stop(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "odd")
    whole = _rows(backfill_us_watchlists(spark, root, "nyse", START, END, f"{tmp_out}/a"))
    pieces = _rows(backfill_us_watchlists(spark, root, "nyse", START, END, f"{tmp_out}/b", chunk_sessions=17))
    # a run that stopped after July, then the whole range again: July is skipped, the rest added
    backfill_us_watchlists(spark, root, "nyse", START, "2024-07-31", f"{tmp_out}/c")
    resumed = _rows(backfill_us_watchlists(spark, root, "nyse", START, END, f"{tmp_out}/c"))
    assert whole and whole == pieces == resumed
    assert len({r[0] for r in whole}) > 20
