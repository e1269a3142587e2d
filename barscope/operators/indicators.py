"""Trailing indicators of every clean bar, in one windowed pass per symbol.

Frames are per symbol, ordered by session date, and count *rows* (sessions
the symbol traded), not calendar days: the n-row frame of a bar is the bar
and up to n-1 earlier bars.  Aggregates skip NULL values but NULL rows still
occupy their place in the frame; a frame without values gives NULL.

How the pass is built (all window operators share one partitioning by symbol
and one sort by date, so the whole pass costs a single shuffle and sort):

* moving sums and means are differences of running sums,
  ``sum(i-n+1..i) = run(i) - run(i-n)``, computed in exact decimals, so each
  span costs O(1) per row instead of re-adding n values;
* trailing minimum and maximum over n rows are built from back-to-back
  blocks: ``min_n(i) = least(block(i), block(i-b), block(i-2b), ...)``.
  Spans up to 30 use 5-row blocks (a short sliding frame), spans 60, 90
  and 180 use the 30-row result as the block.  ``lag`` returns NULL before
  the first row and ``least`` skips NULLs, which gives the shorter frames
  of young symbols exactly.  The pass has three window layers in all.

Values that screens compare stay exact decimals; ``as_output`` helpers cast
to double for reporting.  A duplicated (symbol, date1) key stops the job:
frames over duplicated sessions would not be deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barscope.functions.columns import dec, label
from barscope.markets import INDIA_MIN_LACS, US_MIN_DOLLAR_VOLUME, Market, market as _market

MA_SPANS = (10, 20, 50, 150)
HIGH_LOW_SPANS = (10, 15, 20, 30, 60, 90, 180)



def by_symbol(*views: str):
    """Each symbol's bars in session order, apart for each of the ``views`` columns."""
    return Window.partitionBy("symbol", *views).orderBy("date1")


def within_reach(bars: DataFrame, since: dt.date) -> DataFrame:
    """The bars from session ``since`` on, and of each symbol's earlier ones those that their frames can reach."""
    latest = Window.partitionBy("symbol").orderBy(F.desc("date1"))
    earlier = F.count_if(F.col("date1") < F.lit(since)).over(latest)
    return bars.withColumn("_earlier", earlier).filter(F.col("_earlier") <= max(HIGH_LOW_SPANS)).drop("_earlier")


# Trailing min/max spans built from blocks: span -> (block span, block count).
SMALL_BLOCK, LARGE_BLOCK = 5, 30
_BLOCKS = {10: (5, 2), 15: (5, 3), 20: (5, 4), 30: (5, 6), 60: (30, 2), 90: (30, 3), 180: (30, 6)}


def indicators(bars: DataFrame, mkt: Market | str, views: tuple[str, ...] = ()) -> DataFrame:
    """All trailing indicators of every clean bar of one market.

    ``bars`` holds clean bars (``symbol, date1, open, high, low, close,
    volume, pctchange`` and ``preclose`` for US or ``isin, in_lacs`` for
    India).  Output keeps those columns and adds, as exact decimals:
    ``ma10 ma20 ma50 ma150`` (means rounded half up to 2 places),
    ``volume_ma10`` (rounded to 2), ``range`` (high/low rounded to 6),
    ``avg_range`` (20-row sum of range), ``adr`` (``(avg_range/20 - 1)*100``),
    ``min_n``/``max_n`` and ``pct_nd`` for n in 10..180, ``above10..above150``
    flags, ``label`` and the boolean ``liquid`` gate; US adds
    ``volume_sum90`` and ``dollar_volume``, India ``ma20lacs``.

    ``views`` names columns that tell several histories of a symbol apart, such as
    what was known of it on different days; each gets indicators of its own.

    Catalyst prunes every window expression whose output a query does not
    read, so callers select what they need from this one definition.
    """
    mkt = _market(mkt)
    order = by_symbol(*views)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block = order.rowsBetween(1 - SMALL_BLOCK, Window.currentRow)

    def run_sum(name: str, scale: int) -> Column:
        # 37 digits keep the later difference of two running sums exact at this scale.
        return F.sum(name).over(running).cast(T.DecimalType(37, scale))

    earlier: dict[str, Column] = {}

    def back(name: str, rows: int) -> Column:
        """The value ``rows`` before, looked up once however many results of a layer need it."""
        earlier[f"_{name}_{rows}"] = F.lag(name, rows).over(order)
        return F.col(f"_{name}_{rows}")

    def with_layer(df: DataFrame, results: list[Column]) -> DataFrame:
        """``df`` with ``results``, which take earlier values from ``back``."""
        kept, looked_up = df.columns, [value.alias(name) for name, value in earlier.items()]
        earlier.clear()
        return df.select("*", *looked_up).select(*kept, *results)

    def in_frame(run: str, span: int) -> Column:
        """The sum or count over the last ``span`` rows, from a running one."""
        return F.col(run) - F.coalesce(back(run, span), F.lit(0))

    def of_blocks(kind: str, span: int) -> Column:
        size, count = _BLOCKS[span]
        base = f"{kind}{size}"
        pick = F.least if kind == "min" else F.greatest
        return pick(F.col(base), *[back(base, size * k) for k in range(1, count)])

    us = mkt.is_us
    cols = bars.columns

    # Layer 1: running sums and counts, 5-row min/max, previous date for the key check.
    layer1 = [
        run_sum("close", 18).alias("_s_close"),
        F.count("close").over(running).alias("_n_close"),
        run_sum("volume", 18).alias("_s_vol"),
        F.count("volume").over(running).alias("_n_vol"),
        F.min("close").over(block).alias("min5"),
        F.max("close").over(block).alias("max5"),
        F.lag("date1").over(order).alias("_prev_date"),
    ]
    day_range = F.round(F.try_divide(F.col("high"), F.col("low")), 6)
    if not us:
        layer1 += [
            run_sum("in_lacs", 18).alias("_s_lacs"),
            F.count("in_lacs").over(running).alias("_n_lacs"),
        ]
    df = bars.withColumn("range", day_range)
    df = df.select(
        "*",
        run_sum("range", 6).alias("_s_range"),
        F.count("range").over(running).alias("_n_range"),
        *layer1,
    )

    # Key check: a duplicated (symbol, date1) stops the job.  It guards every
    # running column in a projection between window layers, where it runs on
    # all rows before any later date filter (a filter cannot pass a window).
    dup = F.col("_prev_date") == F.col("date1")
    key_error = F.raise_error(
        F.concat(F.lit("duplicate bar key: "), F.col("symbol"), F.lit(" "), F.col("date1").cast("string"))
    )
    guarded = [c for c in df.columns if c.startswith(("_s_", "_n_")) or c in ("min5", "max5")]
    df = df.select(
        *[c for c in df.columns if c not in guarded and c != "_prev_date"],
        *[F.when(dup, key_error.cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) for c in guarded],
    )

    # Layer 2: frame sums from running sums; min/max up to 30 rows from 5-row blocks.
    def mean(run: str, cnt: str, span: int) -> Column:
        n = in_frame(cnt, span)
        return F.when(n > 0, in_frame(run, span) / n)

    layer2 = [
        *[F.round(mean("_s_close", "_n_close", n), 2).alias(f"ma{n}") for n in MA_SPANS],
        F.round(mean("_s_vol", "_n_vol", 10), 2).alias("volume_ma10"),
        F.when(in_frame("_n_range", 20) > 0, in_frame("_s_range", 20)).alias("avg_range"),
    ]
    for n in (10, 15, 20, 30):
        layer2 += [of_blocks("min", n).alias(f"min{n}"), of_blocks("max", n).alias(f"max{n}")]
    if us:
        layer2.append(
            F.when(in_frame("_n_vol", 90) > 0, in_frame("_s_vol", 90)).alias("volume_sum90")
        )
    else:
        n20 = in_frame("_n_lacs", 20)
        s20 = in_frame("_s_lacs", 20)
        layer2 += [
            F.when(n20 > 0, s20 / n20).alias("ma20lacs"),
            # exact form of ma20lacs > floor: no rounded quotient is compared
            F.coalesce((n20 > 0) & (s20 > dec(INDIA_MIN_LACS) * n20), F.lit(False)).alias("liquid"),
        ]
    df = with_layer(df, layer2)

    if us:
        dollar = F.col("volume_ma10") * F.col("close")
        df = df.select(
            "*",
            dollar.alias("dollar_volume"),
            F.coalesce(dollar > dec(US_MIN_DOLLAR_VOLUME), F.lit(False)).alias("liquid"),
        )

    # Layer 3: min/max over 60, 90 and 180 rows from 30-row blocks, and the
    # symbol's previous bar for two-session patterns (pruned when unused).
    df = with_layer(df, [
        *[e for n in (60, 90, 180) for e in (of_blocks("min", n).alias(f"min{n}"),
                                             of_blocks("max", n).alias(f"max{n}"))],
        *[back(c, 1).alias(f"prev_{c}") for c in ("date1", "open", "close", "liquid")],
    ])

    # Row-level results.
    out = [
        "symbol",
        "date1",
        *[c for c in cols if c not in ("symbol", "date1")],
        "range",
        *[f"ma{n}" for n in MA_SPANS],
        "volume_ma10",
        "avg_range",
        # (avg_range / 20 - 1) * 100 written as 5 * avg_range - 100: exact in decimals
        (F.col("avg_range") * F.lit(5) - F.lit(100)).alias("adr"),
    ]
    for n in HIGH_LOW_SPANS:
        mn, mx = F.col(f"min{n}"), F.col(f"max{n}")
        out += [mn.alias(f"min{n}"), mx.alias(f"max{n}")]
        out.append((F.round(F.try_divide(mx - mn, mn), 6) * F.lit(100)).alias(f"pct{n}d"))
    for n in MA_SPANS:
        out.append(F.when(F.col("close") > F.col(f"ma{n}"), 1).otherwise(0).alias(f"above{n}"))
    out.append(label(mkt.prefix, F.col("symbol"), replace_marks=not us).alias("label"))
    if us:
        out += ["volume_sum90", "dollar_volume"]
    else:
        out.append("ma20lacs")
    out += ["liquid", *[f"prev_{c}" for c in ("date1", "open", "close", "liquid")]]
    return df.select(*out)


def drawdown(n: int) -> Column:
    """Percent of close below its n-row high, as a double; NULL when the high is 0 or NULL."""
    mx = F.col(f"max{n}")
    return F.when(mx != 0, F.lit(100.0) * (mx - F.col("close")).cast("double") / mx.cast("double"))
