"""Row formulas checked against a few printed rows of an older NYSE screen output.

The history behind those rows is not available, so only the row-level
formulas are checked: range, adr, pct10d, dollar volume and the label.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from barscope.functions.columns import label

# symbol, high, low, close, volumeMa10, avgRange, min10, max10 -> range, adr, dollarVolume, pct10d
GOLDEN = [
    ("BKKT", "6.75", "6.1235", "6.5", "2217480.0", "22.836655", "0.3601", "9.96",
     "1.102311", 14.183275000000005, 1.441362e7, "2665.898400"),
    ("CRS", "104.845", "99.97", "103.64", "866150.0", "20.819602", "78.91", "103.64",
     "1.048765", 4.0980100000000075, 8.9767786e7, "31.339500"),
    ("CVNA", "124.2", "115.79", "121.67", "7493080.0", "21.359111", "71.44", "121.67",
     "1.072631", 6.795554999999998, 9.116830436e8, "70.310800"),
    ("IONQ", "9.31", "8.91", "8.94", "5081230.0", "21.249524", "7.49", "9.0",
     "1.044893", 6.247620000000009, 4.5426196199999996e7, "20.160200"),
]


def test_row_formulas(spark):
    dec = "decimal(38,18)"
    df = spark.createDataFrame(
        [g[:8] for g in GOLDEN], "symbol string, high string, low string, close string, vma string, "
                                  "avg_range string, min10 string, max10 string",
    )
    c = {k: F.col(k).cast(dec) for k in ("high", "low", "close", "vma", "avg_range", "min10", "max10")}
    out = df.select(
        "symbol",
        F.round(F.try_divide(c["high"], c["low"]), 6).alias("range"),
        (c["avg_range"] * F.lit(5) - F.lit(100)).cast("double").alias("adr"),
        (c["vma"] * c["close"]).cast("double").alias("dollar"),
        (F.round(F.try_divide(c["max10"] - c["min10"], c["min10"]), 6) * 100).alias("pct10d"),
        label("nyse:", F.col("symbol"), replace_marks=False).alias("label"),
    ).collect()
    for r, g in zip(out, GOLDEN):
        assert r.range == Decimal(g[8])
        assert abs(r.adr - g[9]) < 1e-9
        assert abs(r.dollar - g[10]) < 1e-3
        assert r.pct10d == Decimal(g[11])
        assert r.label == f"nyse:{g[0]},"


def test_indian_label_clean_up(spark):
    df = spark.createDataFrame([("M&M",), ("BAJAJ-AUTO",), ("S&V-2",)], "s string")
    got = [r.l for r in df.select(label("NSE:", F.col("s"), replace_marks=True).alias("l")).collect()]
    assert got == ["NSE:M_M,", "NSE:BAJAJ_AUTO,", "NSE:S_V_2,"]
    us = [r.l for r in df.select(label("nyse:", F.col("s"), replace_marks=False).alias("l")).collect()]
    assert us[1] == "nyse:BAJAJ-AUTO,"
