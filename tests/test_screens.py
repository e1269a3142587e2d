from decimal import Decimal

from pyspark.sql import types as T

from barscope.operators import screens as S

DEC = T.DecimalType(38, 18)
COLS = ["close", "open", "pctchange", "ma10", "ma150", "adr", "min10", "min15", "min30", "min90", "min180",
        "max30", "max90", "max180", "pct10d", "pct15d", "pct30d", "pct90d", "pct180d", "volume_sum90"]
FLAGS = ["above10", "above20", "above50", "above150"]


def snap(spark, rows):
    schema = T.StructType([T.StructField(c, DEC) for c in COLS] + [T.StructField(f, T.IntegerType()) for f in FLAGS])
    full = []
    for r in rows:
        full.append(tuple(None if r.get(c) is None else Decimal(str(r[c])) for c in COLS)
                    + tuple(r.get(f, 1) for f in FLAGS))
    return spark.createDataFrame(full, schema)


def passes(spark, cond, **row):
    return snap(spark, [row]).filter(cond).count() == 1


def test_mover_15_boundaries(spark):
    assert not passes(spark, S.us_mover_15(), close=22, min15=20, pct15d=25)  # 22 > 22.0 fails
    assert passes(spark, S.us_mover_15(), close=Decimal("22.01"), min15=20, pct15d=25)
    assert not passes(spark, S.us_mover_15(), close=Decimal("22.01"), min15=20, pct15d=20)  # pct strict
    assert passes(spark, S.us_mover_15(), close=20, min15=18, pct15d=21)  # close >= 20 inclusive
    assert not passes(spark, S.us_mover_15(), close=Decimal("19.99"), min15=18, pct15d=21)
    assert not passes(spark, S.us_mover_15(), close=22, min15=None, pct15d=25)  # NULL fails
    assert passes(spark, S.india_mover_15(), close=9, min15=8, pct15d=21)
    assert not passes(spark, S.india_mover_15(), close=Decimal("8.99"), min15=8, pct15d=21)


def test_us_mover_30_drawdown_and_adr(spark):
    ok = dict(close=100, min30=70, pct30d=40, ma150=100, max30=Decimal("111.11"), adr=Decimal("4.8"))
    assert passes(spark, S.us_mover(30), **ok)  # drawdown 9.999 % < 10
    assert not passes(spark, S.us_mover(30), **dict(ok, max30=Decimal("111.12")))  # 10.0009 %
    assert not passes(spark, S.us_mover(30), **dict(ok, adr=Decimal("4.799999")))
    assert passes(spark, S.us_mover(30), **dict(ok, close=100, ma150=100))  # close >= ma150 inclusive
    assert not passes(spark, S.us_mover(30), **dict(ok, max30=0))  # drawdown undefined fails


def test_drawdown_at_exact_limit_fails(spark):
    # (max - close) / max = exactly 10 %: not below 10
    assert not passes(spark, S.drawdown_below(30, 10), close=90, max30=100)
    assert passes(spark, S.drawdown_below(30, 10), close=Decimal("90.000001"), max30=100)


def test_narrow_day_and_value_pullback(spark):
    assert passes(spark, S.narrow_day(), close=5, pctchange=Decimal("0.99"))
    assert not passes(spark, S.narrow_day(), close=5, pctchange=1)
    assert not passes(spark, S.narrow_day(), close=5, pctchange=-1)
    assert not passes(spark, S.narrow_day(), close=Decimal("4.99"), pctchange=0)
    assert not passes(spark, S.narrow_day(), close=5, pctchange=None)
    v = dict(close=10, ma10=10, ma150=10, adr=3)
    assert passes(spark, S.value_pullback(), **v)
    assert not passes(spark, S.value_pullback(), **dict(v, close=9, ma10=9, ma150=9))  # close > 9 strict


def test_uptrend_flags_and_bands(spark):
    up = dict(close=Decimal("9.01"), adr=5, pct90d=70)
    assert passes(spark, S.full_uptrend(), **up)
    assert not passes(spark, S.full_uptrend(), **dict(up, above10=0))
    assert passes(spark, S.best_stocks(), **up)
    assert not passes(spark, S.best_stocks(), **dict(up, adr=Decimal("4.99")))
    # nyse lowest band needs all four flags, nasdaq's does not need above10
    assert not passes(spark, S.price_band("nyse", "best_under10"), **dict(up, above10=0))
    assert passes(spark, S.price_band("nasdaq", "best_under10"), **dict(up, above10=0))
    assert passes(spark, S.price_band("nyse", "best_under30"), **dict(up, close=30, pct90d=70))
    assert not passes(spark, S.price_band("nyse", "best_under30"), **dict(up, close=10, pct90d=70))
    assert passes(spark, S.price_band("nasdaq", "best_under100"), **dict(up, close=100, pct90d=60, above20=0))
    assert passes(spark, S.price_band("nasdaq", "best_above100"), **dict(up, close=Decimal("100.01"), pct90d=50))


def test_low_priced_and_penny(spark):
    r = dict(close=5, ma150=4, pct30d=Decimal("50.0001"), adr=5, pct180d=501)
    assert passes(spark, S.low_priced_runner(), **r)
    assert not passes(spark, S.low_priced_runner(), **dict(r, close=Decimal("5.01")))
    assert passes(spark, S.low_priced_runner(60), **dict(r, close=60, ma150=50))
    assert passes(spark, S.penny_stock_runner(), **r)
    assert not passes(spark, S.penny_stock_runner(), **dict(r, pct180d=500))


def test_two_session_pattern_shapes(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [
            # t_open, t_close, t_adr, y_open, y_close, expected
            ("mid", 9.0, 10.5, 4.0, 11.0, 10.0, True),   # closes exactly at y's midpoint
            ("below", 9.0, 10.49, 4.0, 11.0, 10.0, False),
            ("engulf", 9.0, 12.0, 4.0, 11.0, 10.0, True),  # no upper bound
            ("upday", 9.0, 10.5, 4.0, 10.0, 11.0, False),
            ("gapup", 10.0, 10.8, 4.0, 11.0, 10.0, False),  # t opens at y close
            ("calm", 9.0, 10.5, 3.0, 11.0, 10.0, False),  # adr must exceed 3
        ],
        "case string, t_open double, t_close double, t_adr double, y_open double, y_close double, ok boolean",
    )
    cols = {c: F.col(c).cast("decimal(38,18)") for c in ["t_open", "t_close", "t_adr", "y_open", "y_close"]}
    got = df.select("case", "ok", S.two_session(cols["t_open"], cols["t_close"], cols["t_adr"],
                                                cols["y_open"], cols["y_close"]).alias("hit")).collect()
    for r in got:
        assert r.hit == r.ok, r.case
