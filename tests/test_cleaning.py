import datetime as dt
import random

from pyspark.sql import functions as F

from barscope.operators.audit import classify_loads, quality_counts, rejected_rows
from barscope.operators.cleaning import as_states, clean_bars, clean_from_states, reduce_latest
from barscope.sources.bars import normalize, us_session_date
from barscope.sources.schemas import value_columns
from tests.rows import T0, us_frame, us_row

US_VALUES = value_columns(True)


def _clean(spark, rows):
    return clean_bars(normalize(us_frame(spark, rows), "nyse"), US_VALUES)


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_session_date_rules(spark):
    texts = ["20240809", "20240230", "2024-08-09", "bad", "", "2024080", "202408091", " 20240809", "00000101"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", us_session_date(F.col("t")).alias("d")).collect()}
    assert got["20240809"] == dt.date(2024, 8, 9)
    assert all(got[t] is None for t in texts[1:])


def test_latest_load_wins_and_repeats_count_once(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    rows = [
        us_row("AAA", "20240102", 10, loaded=t1),
        us_row("AAA", "20240102", 11, loaded=t2),  # correction
        us_row("AAA", "20240102", 11, loaded=t2),  # exact repeat of the correction
        us_row("BBB", "20240102", 5, loaded=t1),
    ]
    got = {(r.symbol, r.close) for r in _clean(spark, rows).collect()}
    assert got == {("AAA", 11), ("BBB", 5)}


def test_conflict_at_latest_drops_key_even_with_older_load(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    rows = [
        us_row("AAA", "20240102", 10, loaded=t1),
        us_row("AAA", "20240102", 11, loaded=t2),
        us_row("AAA", "20240102", 12, loaded=t2),
        us_row("BBB", "20240102", None, volume=None, loaded=t1),  # NULLs are values, not conflicts
        us_row("BBB", "20240102", None, volume=None, loaded=t1),
    ]
    got = [(r.symbol, r.close) for r in _clean(spark, rows).collect()]
    assert got == [("BBB", None)]


def test_bad_dates_and_case_sensitive_symbols(spark):
    rows = [
        us_row("AAA", "bad", 10),
        us_row("AAA", "2024-01-02", 10),
        us_row("aaa", "20240102", 10),
        us_row("AAA ", "20240102", 10),
    ]
    got = sorted(r.symbol for r in _clean(spark, rows).collect())
    assert got == ["AAA ", "aaa"]


def _random_loads(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        sym = rnd.choice(["AAA", "BBB", "CCC"])
        day = f"202401{rnd.randint(2, 6):02d}"
        loaded = T0 + dt.timedelta(minutes=rnd.randint(0, 5))
        close = rnd.choice([10, 11, None])
        rows.append(us_row(sym, day, close, loaded=loaded))
    rows += rows[:40]  # exact repeats
    rows.append(us_row("AAA", "bad", 1))
    return rows


def test_batching_and_order_do_not_change_result(spark):
    rows = _random_loads(7)
    whole = _clean(spark, rows)
    # reduce batch by batch, feeding each reduced state into the next merge
    state = None
    for i in range(0, len(rows), 70):
        batch = normalize(us_frame(spark, rows[i:i + 70]), "nyse")
        batch_states = reduce_latest(as_states(batch, US_VALUES), US_VALUES)
        merged = batch_states if state is None else state.unionByName(batch_states)
        state = reduce_latest(merged, US_VALUES)
    batched = clean_from_states(state, US_VALUES)
    shuffled = _clean(spark, random.Random(3).sample(rows, len(rows)))
    assert _as_set(whole) == _as_set(batched) == _as_set(shuffled)
    # applying the same batch twice changes nothing
    again = reduce_latest(state.unionByName(state), US_VALUES)
    assert _as_set(clean_from_states(again, US_VALUES)) == _as_set(whole)


def test_classification_agrees_with_cleaning(spark):
    rows = _random_loads(11)
    loads = normalize(us_frame(spark, rows), "nyse")
    classified = classify_loads(loads, US_VALUES)
    kept = classified.filter(F.col("status") == "kept").select("symbol", "date1", *US_VALUES, "loaded_at")
    assert _as_set(kept) == _as_set(clean_bars(loads, US_VALUES))
    q = quality_counts(classified).first()
    assert q.raw_rows == len(rows)
    assert q.raw_rows == q.bad_dates + q.conflicts + q.exact_repeats + q.superseded + q.clean_rows
    assert rejected_rows(loads, US_VALUES).count() == q.bad_dates + q.conflicts
