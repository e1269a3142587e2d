"""The mover forecast against plain regressions on the outcomes known at the time (picks made up)."""

import datetime as dt

import numpy as np
import pytest

from barscope.plans.forecast import LEAST, MOST, PRIOR_PICKS, traits, with_chances

SCHEMA = "id int, date1 date, known_on date, rose boolean, traits array<double>"


def made_up(spark, count):
    rng, size = np.random.default_rng(5), len(traits())
    rows = []
    for i in range(count):
        day = dt.date(2023, 1, 2) + dt.timedelta(days=int(rng.integers(0, 300)))
        x = rng.normal(0, 1, size)
        known = None if i % 50 == 0 else day + dt.timedelta(days=int(rng.integers(28, 60)))
        rose = None if known is None or i % 31 == 0 else bool(rng.random() < (0.9 if x[0] > 0 else 0.2))
        rows.append((i, day, known, rose, x.tolist()))
    return rows


def chances(spark, rows):
    return {r.id: r.chance for r in with_chances(spark.createDataFrame(rows, SCHEMA)).collect()}


def plain(rows, day):
    """Constant and weights of a ridge regression over what was known before the month of ``day``."""
    known = [(x, rose) for _, _, seen, rose, x in rows if rose is not None and seen < day.replace(day=1)]
    if not known:
        return None
    x, y = np.array([k[0] for k in known]), np.array([k[1] for k in known], float)
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-6)
    z = np.vstack([(x - mean) / scale, np.sqrt(PRIOR_PICKS) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(z, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=None)[0]
    return lambda traits: np.clip(y.mean() + (np.array(traits) - mean) / scale @ weights, LEAST, MOST)


def test_each_month_learns_from_outcomes_known_before_it(spark):
    rows = made_up(spark, 3000)
    got, models = chances(spark, rows), {}
    assert len(got) == 3000
    for i, day, _, _, x in rows:
        month = day.replace(day=1)
        model = models.setdefault(month, plain(rows, month))
        assert got[i] == pytest.approx(0.5 if model is None else model(x))
    late = [r for r in rows if r[1] >= dt.date(2023, 7, 1) and r[3] is not None]
    right = np.mean([(got[i] > 0.55) == rose for i, _, _, rose, _ in late])
    assert right > 0.75


def test_without_outcomes_every_chance_is_even(spark):
    rows = [(*r[:2], None, None, r[4]) for r in made_up(spark, 5)]
    assert set(chances(spark, rows).values()) == {0.5}
    assert chances(spark, []) == {}
