"""Screen predicates over a liquid snapshot.

Every predicate reads the exact decimal columns of
:func:`barscope.operators.indicators.indicators`.  A NULL operand fails
the test (``passes``).  Thresholds are stated once here, in natural order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barscope.functions.columns import dec, passes, ratio_below



def _close() -> Column:
    return F.col("close")


def rise_from_low(span: int, factor) -> Column:
    """close > factor x min_n (e.g. factor 1.10: up more than 10 % from the low)."""
    return _close() > F.col(f"min{span}") * dec(factor)


def spread_above(span: int, pct) -> Column:
    return F.col(f"pct{span}d") > dec(pct)


def drawdown_below(span: int, pct) -> Column:
    """100 x (max_n - close) / max_n < pct, compared without rounding the quotient."""
    mx = F.col(f"max{span}")
    return ratio_below((mx - _close()) * F.lit(100), mx, pct)


def adr_at_least(value) -> Column:
    return F.col("adr") >= dec(value)


def above_all(*spans: int) -> Column:
    cond = F.lit(True)
    for n in spans:
        cond = cond & (F.col(f"above{n}") == 1)
    return cond


# US movers by horizon: (rise factor over the low, min spread %, max drawdown %).
US_MOVERS = {
    30: (1.30, 30, 10),
    90: (1.40, 70, 20),
    180: (1.50, 90, 40),
}
US_MOVER_MIN_ADR = 4.8
US_MIN_PRICE = 20

# Indian long movers by horizon: (rise factor over the low, min spread %).
INDIA_MOVERS = {
    30: (1.30, 30),
    90: (1.40, 70),
    180: (1.50, 90),
}
INDIA_MOVER_MIN_ADR = 2
INDIA_MIN_PRICE = 9


def us_mover_15() -> Column:
    return passes(rise_from_low(15, 1.10) & spread_above(15, 20) & (_close() >= dec(US_MIN_PRICE)))


def us_mover(span: int) -> Column:
    factor, pct, dd = US_MOVERS[span]
    return passes(
        rise_from_low(span, factor)
        & spread_above(span, pct)
        & (_close() >= F.col("ma150"))
        & drawdown_below(span, dd)
        & adr_at_least(US_MOVER_MIN_ADR)
        & (_close() >= dec(US_MIN_PRICE))
    )


def us_combined() -> Column:
    return us_mover(30) | us_mover(90) | us_mover(180)


def low_priced_runner(max_close=5) -> Column:
    return passes(
        spread_above(30, 50) & adr_at_least(5) & (_close() >= F.col("ma150")) & (_close() <= dec(max_close))
    )


def penny_stock_runner(max_close=5) -> Column:
    return low_priced_runner(max_close) & passes(spread_above(180, 500))


def full_uptrend() -> Column:
    return passes(above_all(10, 20, 50, 150) & (_close() > dec(9)))


def best_stocks() -> Column:
    return full_uptrend() & passes(adr_at_least(5))


def value_pullback() -> Column:
    return passes(
        (_close() <= F.col("ma10")) & (_close() >= F.col("ma150")) & adr_at_least(3) & (_close() > dec(9))
    )


def narrow_day() -> Column:
    pct = F.col("pctchange")
    return passes((pct > dec(-1)) & (pct < dec(1)) & (_close() >= dec(5)))


def mover_10() -> Column:
    return passes(rise_from_low(10, 1.10) & spread_above(10, 20) & adr_at_least(4) & (_close() >= dec(9)))


def india_mover_15() -> Column:
    return passes(rise_from_low(15, 1.10) & spread_above(15, 20) & (_close() >= dec(INDIA_MIN_PRICE)))


def india_mover(span: int) -> Column:
    factor, pct = INDIA_MOVERS[span]
    return passes(
        rise_from_low(span, factor)
        & spread_above(span, pct)
        & (_close() >= F.col("ma150"))
        & adr_at_least(INDIA_MOVER_MIN_ADR)
        & (_close() >= dec(INDIA_MIN_PRICE))
    )


def india_combined() -> Column:
    return india_mover(30) | india_mover(90) | india_mover(180)


def mover_15(is_us: bool) -> Column:
    return us_mover_15() if is_us else india_mover_15()


def combined_universe(is_us: bool) -> Column:
    return us_combined() if is_us else india_combined()


# Uptrend leaders by price band: (band, lower bound exclusive, upper bound
# inclusive, min 90-session spread %).  All need adr >= 5.
PRICE_BANDS = [
    ("best_under10", None, 10, 70),
    ("best_under30", 10, 30, 70),
    ("best_under50", 30, 50, 70),
    ("best_under100", 50, 100, 60),
    ("best_above100", 100, None, 50),
]

# Trend flags each band needs, per market: (flags of the lowest band, flags of the others).
BAND_FLAGS = {
    "nyse": ((10, 20, 50, 150), (20, 50, 150)),
    "nasdaq": ((20, 50, 150), (50, 150)),
}


def price_band(market_name: str, band: str) -> Column:
    low_flags, other_flags = BAND_FLAGS[market_name]
    for i, (name, lo, hi, pct) in enumerate(PRICE_BANDS):
        if name != band:
            continue
        cond = F.col("pct90d") >= dec(pct)
        if lo is not None:
            cond = cond & (_close() > dec(lo))
        if hi is not None:
            cond = cond & (_close() <= dec(hi))
        flags = low_flags if i == 0 else other_flags
        return passes(cond & above_all(*flags) & adr_at_least(5))
    raise ValueError(f"unknown price band {band!r}")


def two_session(t_open: Column, t_close: Column, t_adr: Column, y_open: Column, y_close: Column) -> Column:
    """Down day y, then day t opening below y's close and closing at or above y's midpoint.

    No upper bound: an engulfing day t passes too.
    """
    body = y_open - y_close
    return passes(
        (y_close > t_open)
        & (body > 0)
        # t.close >= y.close + body / 2, doubled to stay exact
        & (t_close * F.lit(2) >= y_close * F.lit(2) + body)
        & (t_close > dec(5))
        & (t_adr > dec(3))
    )


FLOAT_MAX_RATIO = 1.42


def float_rotation() -> Column:
    """outstanding > 0, outstanding / volume_sum90 < 1.42, close > 9, close >= ma150.

    Uses the exact decimal share count where it fits, else the double.
    """
    o_exact, o = F.col("outstanding_exact"), F.col("outstanding")
    v = F.col("volume_sum90")
    exact = F.when(o_exact.isNotNull(), (o_exact > 0) & ratio_below(o_exact, v, FLOAT_MAX_RATIO))
    approx = (o > 0) & ratio_below(o, v.cast("double"), FLOAT_MAX_RATIO)
    return passes(F.coalesce(exact, approx) & (_close() > dec(9)) & (_close() >= F.col("ma150")))
