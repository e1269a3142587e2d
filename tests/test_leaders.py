"""Session leaders and yearly extremes on hand-made bars."""

import datetime as dt
import re

from barscope.operators.cleaning import clean_bars
from barscope.operators.indicators import indicators
from barscope.plans.jobs import all_markets_watchlists, screen_names
from barscope.plans.leaders import leading_symbols, yearly_extremes
from barscope.sources.bars import normalize
from barscope.sources.schemas import value_columns
from tests.rows import us_frame, us_row


def rows_of(spark, bars):
    rows = [us_row(s, day.strftime("%Y%m%d"), close, volume=10**7, pct=pct) for s, day, close, pct in bars]
    return indicators(clean_bars(normalize(us_frame(spark, rows), "nyse"), value_columns(True)), "nyse")


def test_leaders_are_cut_at_ties_by_symbol_before_the_shuffle(spark):
    days = [dt.date(2024, 3, d) for d in (4, 5)]
    changes = {"B": 3, "a": 3, "C": 3, "D": None, "E": 9}
    ind = rows_of(spark, [(s, d, 50, pct) for s, pct in changes.items() for d in days])
    top = leading_symbols(ind, 2)
    assert sorted((r.date1, r.rank, r.symbol, r.times) for r in top.collect()) == [
        (d, rank, s, n) for n, d in enumerate(days, 1) for rank, s in ((1, "E"), (2, "B"))
    ]
    assert "Partial" in [line for line in top._jdf.queryExecution().toString().splitlines() if "WindowGroupLimit" in line][-1]


def test_a_year_is_measured_in_days(spark):
    """HALT last traded at its high more than a year ago, and at an equal close within the year."""
    day = dt.date
    bars = [("HALT", day(2023, 2, 27), 90, 1), ("HALT", day(2023, 2, 28), 40, 1), ("HALT", day(2024, 2, 29), 41, 1)]
    bars += [("HALT", day(2024, 3, 1), 41, 1), ("HALT", day(2024, 3, 4), 39, 1), ("HALT", day(2025, 3, 3), 50, 1), ("HALT", day(2025, 3, 5), 50, 1)]
    got = {r.date1: (r.measured, r.highs, r.lows) for r in yearly_extremes(rows_of(spark, bars)).collect()}
    assert got == {
        day(2023, 2, 27): (0, 0, 0), day(2023, 2, 28): (0, 0, 0), day(2024, 2, 29): (1, 1, 0), day(2024, 3, 1): (1, 0, 0),
        day(2024, 3, 4): (1, 0, 1), day(2025, 3, 3): (1, 1, 0), day(2025, 3, 5): (1, 0, 0),
    }


def test_every_list_has_a_folder(spark, data_dir, tmp_path):
    all_markets_watchlists(spark, f"{data_dir}/sf0.001", out=str(tmp_path))
    assert all((tmp_path / f"market={m}" / f"screen={s}").is_dir() for m, s in screen_names())


def test_year_long_frames_compare_whole_numbers(spark):
    plan = yearly_extremes(rows_of(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"YEAR, currentrow\$\(\)\)\) AS \w+#\d+(L?)", plan) == ["L", "L"]
