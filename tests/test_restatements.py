"""Restated watch-lists against plain screens of what was loaded by each evening."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barscope.operators.cleaning import bar_versions, clean_bars
from barscope.operators.indicators import indicators
from barscope.plans.outcomes import followed_screens
from barscope.plans.restatements import restatements, restated_sessions, shared_views
from barscope.markets import market
from barscope.sources.bars import normalize
from barscope.sources.schemas import value_columns
from tests.rows import india_frame, india_row, sessions, us_frame, us_row

DAYS = sessions(230)


def evening(day, later=0):
    return dt.datetime.combine(day, dt.time(21)) + dt.timedelta(days=later)


def on_time(symbol, prices, row):
    return [row(symbol, day, price, loaded=evening(day)) for day, price in zip(DAYS, prices)]


def us(symbol, day, close, **kw):
    return us_row(symbol, day.strftime("%Y%m%d"), close, volume=10**6, **kw)


def india(symbol, day, close, **kw):
    return india_row(symbol, day, close, lacs=500, **kw)


def listed(loads, mkt, day):
    """(screen, label) of the lists of one session, from the given loads alone."""
    rows = indicators(clean_bars(loads, value_columns(mkt.is_us)), mkt).where((F.col("date1") == day) & F.col("liquid"))
    found = rows.select("label", *[test.alias(name) for name, test in followed_screens(mkt).items()]).collect()
    return {(name, r.label) for r in found for name in followed_screens(mkt) if r[name]}


@pytest.mark.parametrize("name", ["nyse", "nse"])
def test_equals_two_plain_screens_of_every_session(spark, name):
    mkt, make = (market(name), us if name == "nyse" else india)
    rising = [30 + (i % 40) * (1 + i / 100) for i in range(230)]
    rows = on_time("A-B", rising, make) + on_time("CALM", [50] * 230, make) + on_time("A&B", [40] * 230, make)
    rows += on_time("DROP", [*[30] * 204, *[45] * 26], make) + [make("DROP", DAYS[204], 30, loaded=evening(DAYS[204], 5))]
    rows += [make("A-B", DAYS[205], 400, loaded=evening(DAYS[205], 6))]  # corrected six days later
    rows += [make("CALM", DAYS[200], 20, loaded=evening(DAYS[200], 9)), make("LATE", DAYS[203], 30, loaded=evening(DAYS[210]))]
    rows += [make("LATE", d, 20 + i, loaded=evening(d)) for i, d in enumerate(DAYS[195:203])]
    rows += [make("A&B", DAYS[202], p, loaded=evening(DAYS[202], 3)) for p in (70, 71)]  # in conflict from then on
    frame = us_frame if mkt.is_us else india_frame
    loads = normalize(frame(spark, rows), mkt).persist()
    want, days = set(), [DAYS[i] for i in (203, 204, 207)]
    for day in days:
        now = listed(loads, mkt, day)
        then = listed(loads.where(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))), mkt, day)
        want |= {(s, day, label, "added") for s, label in now - then} | {(s, day, label, "dropped") for s, label in then - now}
    repeated = loads.union(loads).orderBy(F.rand(1))
    assert {tuple(r) for r in restatements(repeated, mkt).collect() if r.date1 in days} == want
    assert {w[3] for w in want} == {"added", "dropped"}


def test_nothing_late_nothing_restated(spark):
    rising = [30 + (i % 40) * (1 + i / 100) for i in range(230)]
    rows = on_time("AAA", rising, us) + [us("AAA", d, 1, loaded=dt.datetime.combine(d, dt.time(15))) for d in DAYS]
    assert restatements(normalize(us_frame(spark, rows), "nyse"), "nyse").collect() == []


def test_sessions_between_late_loads_share_a_pass(spark):
    rows = on_time("AAA", [20 + i % 7 for i in range(230)], us)
    rows += [us("AAA", DAYS[100], 90, loaded=evening(DAYS[130])), us("AAA", DAYS[120], 80, loaded=evening(DAYS[150]))]
    values = value_columns(True)
    restated = restated_sessions(bar_versions(normalize(us_frame(spark, rows), "nyse"), values), values)
    assert restated.count() == 50
    views = shared_views(restated).orderBy("view").select("first", "view").collect()
    assert [tuple(v) for v in views] == [(DAYS[100], DAYS[129]), (DAYS[130], DAYS[149])]
