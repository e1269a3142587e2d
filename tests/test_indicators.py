import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barscope.operators.cleaning import clean_bars
from barscope.operators.indicators import HIGH_LOW_SPANS, indicators, within_reach
from barscope.sources.bars import normalize
from barscope.sources.schemas import value_columns
from tests.rows import sessions, us_frame, us_row

LENGTHS = [1, 9, 10, 11, 19, 20, 149, 150, 180, 185]


def _closes(n: int, seed: int):
    # deterministic wiggle with some NULLs; made-up prices
    out = []
    for i in range(n):
        v = Decimal(10 + ((i * 7 + seed) % 13)) + Decimal(((i * 3 + seed) % 100)) / 100
        out.append(None if (i + seed) % 17 == 0 else v)
    return out


@pytest.fixture(scope="module")
def history(spark):
    rows, expect = [], {}
    for k, n in enumerate(LENGTHS):
        sym = f"S{n:03d}"
        # every tenth session skipped: frames count rows, not days
        days = [d for j, d in enumerate(sessions(2 * n + 5, dt.date(2023, 1, 2))) if j % 10 != 3][:n]
        closes = _closes(n, k)
        for d, c in zip(days, closes):
            low = Decimal(0) if c is not None and c > 22 else (c - Decimal("0.5") if c is not None else None)
            rows.append(us_row(sym, d.strftime("%Y%m%d"), c, high=None if c is None else c + 1, low=low,
                               volume=1000 + int(c or 0)))
        expect[sym] = (days, closes)
    bars = clean_bars(normalize(us_frame(spark, rows), "nyse"), value_columns(True))
    got = {}
    for r in indicators(bars, "nyse").collect():
        got[(r.symbol, r.date1)] = r
    return expect, got


def _frame(vals, i, n):
    return [v for v in vals[max(0, i - n + 1): i + 1] if v is not None]


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_min_max_and_means_match_brute_force(history):
    expect, got = history
    for sym, (days, closes) in expect.items():
        for i, day in enumerate(days):
            r = got[(sym, day)]
            for n in HIGH_LOW_SPANS:
                f = _frame(closes, i, n)
                assert getattr(r, f"min{n}") == (min(f) if f else None)
                assert getattr(r, f"max{n}") == (max(f) if f else None)
                pct = getattr(r, f"pct{n}d")
                if f and min(f) > 0:
                    assert pct == _half_up((max(f) - min(f)) / min(f), 6) * 100
            for n in (10, 20, 50, 150):
                f = _frame(closes, i, n)
                want = _half_up(sum(f) / len(f), 2) if f else None
                assert getattr(r, f"ma{n}") == want
                flag = getattr(r, f"above{n}")
                assert flag == (1 if closes[i] is not None and want is not None and closes[i] > want else 0)


def test_adr_divides_by_twenty_and_zero_low_gives_null(history):
    expect, got = history
    for sym, (days, closes) in expect.items():
        ranges = []
        for i, day in enumerate(days):
            r = got[(sym, day)]
            c = closes[i]
            rng = None
            if c is not None and c <= 22:
                rng = _half_up((c + 1) / (c - Decimal("0.5")), 6)
            assert r.range == rng
            ranges.append(rng)
            f = _frame(ranges, i, 20)
            assert r.avg_range == (sum(f) if f else None)
            if f:
                assert r.adr == (sum(f) / 20 - 1) * 100
    young = got[("S001", expect["S001"][0][0])]
    assert young.adr is None or young.adr < -90


def test_duplicate_key_stops_the_job(spark):
    bars = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 2), Decimal(1)), ("AAA", dt.date(2024, 1, 2), Decimal(2))],
        "symbol string, date1 date, close decimal(38,18)",
    )
    for c in ("open", "high", "low", "volume", "preclose", "pctchange"):
        bars = bars.withColumn(c, bars.close)
    with pytest.raises(Exception, match="duplicate bar key"):
        indicators(bars, "nyse").select("symbol", "ma10").collect()


def test_a_snapshot_needs_only_bars_within_reach(spark):
    days = sessions(400)
    rows = [us_row(s, days[i].strftime("%Y%m%d"), 20 + i * 7 % 31, volume=10**6 + i) for s, step in (("AAA", 1), ("RARE", 3)) for i in range(0, 400, step)]
    bars = clean_bars(normalize(us_frame(spark, rows), "nyse"), value_columns(True))
    near = within_reach(bars, days[390])
    assert {r.symbol: r["count"] for r in near.groupBy("symbol").count().collect()} == {"AAA": 190, "RARE": 134}
    latest = lambda b: sorted(map(tuple, indicators(b, "nyse").where(F.col("date1") >= days[390]).collect()))
    assert latest(near) == latest(bars)


def test_earlier_values_are_looked_up_once(spark):
    bars = clean_bars(normalize(us_frame(spark, []), "nyse"), value_columns(True))
    plan = indicators(bars, "nyse")._jdf.queryExecution().optimizedPlan().toString()
    layers = [re.findall(r"lag\((\w+#\d+, -?\d+)", line) for line in plan.splitlines() if "Window [" in line]
    assert len(layers) == 3 and sum(map(len, layers)) > 30
    assert all(len(found) == len(set(found)) for found in layers)
