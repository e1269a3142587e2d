import datetime as dt

from pyspark.sql import functions as F

from barscope.operators.patterns import consecutive_patterns, session_calendar
from barscope.plans.screening import only_in
from barscope.plans.sinks import read_list, read_pairs_csv, write_list, write_pairs_csv
from barscope.sources.shares import parse_number


def test_only_in_keeps_null_isin_and_matches_across_symbols(spark):
    left = spark.createDataFrame(
        [("A", "IN1", "BSE:A,"), ("B", None, "BSE:B,"), ("C", "IN3", "BSE:C,"), ("D", "IN4", "BSE:D,")],
        "symbol string, isin string, label string",
    )
    # NSE lists company IN3 under another symbol; a NULL isin on the right matches nothing
    right = spark.createDataFrame([("CC", "IN3", "NSE:CC,"), ("X", None, "NSE:X,")],
                                  "symbol string, isin string, label string")
    got = sorted(r.label for r in only_in(left, right).collect())
    assert got == ["BSE:A,", "BSE:B,", "BSE:D,"]


def test_consecutive_patterns_need_the_previous_market_session(spark):
    d1, d2, d3 = dt.date(2024, 6, 12), dt.date(2024, 6, 13), dt.date(2024, 6, 14)
    rows = [
        # symbol, date1, open, close, adr, liquid, prev_date1, prev_open, prev_close, prev_liquid
        ("AAA", d3, 9.0, 10.6, 4.0, True, d2, 11.0, 10.0, True),   # pattern on consecutive sessions
        ("BBB", d3, 9.0, 10.6, 4.0, True, d1, 11.0, 10.0, True),   # absent on d2: dropped
        ("CCC", d3, 9.0, 10.6, 4.0, True, d2, 11.0, 10.0, False),  # y not liquid
        ("CCC", d2, 9.0, 9.5, 4.0, True, d1, 9.0, 9.5, True),
        ("AAA", d2, 11.0, 10.0, 4.0, True, d1, 10.0, 10.0, True),
    ]
    ind = spark.createDataFrame(
        rows, "symbol string, date1 date, open double, close double, adr double, liquid boolean, "
              "prev_date1 date, prev_open double, prev_close double, prev_liquid boolean",
    )
    for c in ("open", "close", "adr", "prev_open", "prev_close"):
        ind = ind.withColumn(c, F.col(c).cast("decimal(38,18)"))
    ind = ind.withColumn("label", F.concat(F.lit("BSE:"), "symbol", F.lit(",")))
    cal = session_calendar(spark.createDataFrame([(d,) for d in (d1, d2, d3)], "date1 date"))
    got = [(r.date1, r.label) for r in consecutive_patterns(ind, cal).collect()]
    assert got == [(d3, "BSE:AAA,")]


def test_list_and_csv_sinks_round_trip(spark, tmp_out):
    labels = spark.createDataFrame([("BSE:M_M,",), ("BSE:BAJAJ_AUTO,",)], "label string")
    path = f"{tmp_out}/list"
    write_list(labels, path)
    write_list(labels, path)  # overwrite, not append
    assert sorted(r.label for r in read_list(spark, path, "x").collect()) == ["BSE:BAJAJ_AUTO,", "BSE:M_M,"]
    pairs = spark.createDataFrame([("M&M", "NSE:M_M,")], "symbol string, label string")
    write_pairs_csv(pairs, f"{tmp_out}/pairs")
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{tmp_out}/pairs/*.csv"))
    assert text.strip() == 'M&M,"NSE:M_M,"'  # the trailing comma makes the label quoted
    assert [tuple(r) for r in read_pairs_csv(spark, f"{tmp_out}/pairs").collect()] == [("M&M", "NSE:M_M,")]


def test_share_count_parsing(spark):
    cases = {
        "287910362": 287910362.0, " 12 ": 12.0, "1.5E+08": 1.5e8, "6.554e+07": 6.554e7, "3.0": 3.0,
        "-5": -5.0, "0": 0.0, "": None, "N/A": None, "1,234": None, "12abc": None, "NaN": None,
        "Infinity": None, "1e": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None
