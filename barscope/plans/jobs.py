"""Daily screen jobs: one indicator pass per market, every list written, rows returned.

Each job computes a market's indicators once, keeps only the rows of the
run's session date(s) that pass the liquidity gate, persists that small
snapshot and derives every list from it.  Lists are written one folder
each (text, one label per line, overwrite); the returned DataFrame reads the
written folders back, so it shows exactly what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import INDIA_AS_OF, INDIA_PREV, MARKETS, US_AS_OF, as_date, market as _market
from barscope.operators import screens as S
from barscope.operators.breadth import breadth_row
from barscope.plans.bars import market_indicators
from barscope.plans.screening import labels, narrow_movers, only_in, pattern_pairs, snapshot_of, snapshot_report
from barscope.plans.sinks import (
    make_folder, read_list, read_pairs_csv, union_all, write_list, write_pairs_csv, write_report,
)
from barscope.session import job_output, shared_dir
from barscope.sources.bars import load_bars
from barscope.sources.shares import load_outstanding
from barscope.sources.bars import table_path


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _materialised(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for a market's gated snapshot (a few rows per symbol) that many
    screens read: each screen prunes different columns, so without it the
    planner could not share one indicator pass between them.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def quarantine_bad_dates(spark: SparkSession, root: str, market: str, path: str) -> None:
    """Raw rows whose session date does not parse, with the reason, as a table."""
    mkt = _market(market)
    bad = load_bars(spark, root, mkt).filter(F.col("date1").isNull())
    bad.select(
        F.lit(mkt.name).alias("market"), "symbol", "date_text", "loaded_at", F.lit("bad_date").alias("reason")
    ).hint("rebalance").write.mode("overwrite").parquet(path)


# --- US -------------------------------------------------------------------------

def us_lists(snap: DataFrame, name: str) -> dict[str, DataFrame]:
    """The four watch-lists of the daily US job, by folder name."""
    return {
        f"{name}_million": labels(snap, S.low_priced_runner()),
        f"{name}_ma15_move": labels(snap, S.us_mover_15()),
        f"{name}_combine": labels(snap, S.us_combined()),
        f"{name}_best_stocks": labels(snap, S.best_stocks()),
    }


def run_us_job(spark: SparkSession, root: str, market: str, as_of, out: str) -> DataFrame:
    """Daily US screen of ``market`` at ``as_of``; writes under ``out/<market>/``.

    Writes four lists, a one-row breadth report and the quarantine of rows
    with unparseable dates.  Returns ``list, label`` rows read back.
    """
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("run_us_job takes nyse or nasdaq")
    day = as_date(as_of, US_AS_OF)
    base = f"{out}/{mkt.name}"
    snap = _persisted(snapshot_of(market_indicators(spark, root, mkt, day, since=day), day))
    try:
        lists = us_lists(snap, mkt.name)
        for name, df in lists.items():
            write_list(df, f"{base}/{name}")
        write_report(breadth_row(snap, mkt.name, day, True), f"{base}/{mkt.name}_breadth")
    finally:
        snap.unpersist()
    quarantine_bad_dates(spark, root, mkt, f"{base}/quarantine")
    return union_all([read_list(spark, f"{base}/{name}", name) for name in lists])


def nyse_screen_job(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Whole daily NYSE screen; returns the written ``list, label`` rows."""
    return run_us_job(spark, root, "nyse", as_of, out or job_output(spark, "nyse_screen_job", root))


def nasdaq_screen_job(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Whole daily NASDAQ screen; returns the written ``list, label`` rows."""
    return run_us_job(spark, root, "nasdaq", as_of, out or job_output(spark, "nasdaq_screen_job", root))


# --- India ---------------------------------------------------------------------

def india_days(spark: SparkSession, root: str, market: str, as_of: dt.date, prev: dt.date) -> DataFrame:
    """Gated indicator rows of the run's two sessions, from one pass over the market."""
    ind = market_indicators(spark, root, market, max(as_of, prev), since=min(as_of, prev))
    return ind.filter(F.col("date1").isin(as_of, prev) & F.col("liquid"))


def india_lists(days: dict[str, DataFrame], day: dt.date, before: dt.date) -> dict[str, DataFrame]:
    """The lists of the daily Indian job, by folder name, from the two sessions' gated rows of each exchange.

    ``india_union_15`` has pairs (symbol, label), the others labels.
    """
    movers = {
        m: rows.filter((F.col("date1") == F.lit(day)) & S.india_mover_15() & F.col("label").isNotNull())
        .select("symbol", "isin", "label")
        for m, rows in days.items()
    }
    pairs = [movers[m].select("symbol", "label") for m in ("bse", "nse")]
    return {
        "india_bse_ma10_move": movers["bse"].select("label").distinct(),
        "india_bse_pattern_screener": pattern_pairs(days["bse"], day, before),
        "india_bse_ma10_move_filtered": only_in(movers["bse"], movers["nse"]),
        "india_nse_ma10_move": movers["nse"].select("label").distinct(),
        "india_nse_pattern_screener": pattern_pairs(days["nse"], day, before),
        "india_union_15": union_all(pairs).distinct(),
    }


def run_india_job(spark: SparkSession, root: str, as_of, prev, out: str) -> DataFrame:
    """Daily India screen: BSE part, then NSE part using the BSE movers of the same run."""
    day, before = as_date(as_of, INDIA_AS_OF), as_date(prev, INDIA_PREV)
    written: list[DataFrame] = []
    days = {m: _persisted(india_days(spark, root, m, day, before)) for m in ("bse", "nse")}
    try:
        lists = india_lists(days, day, before)
        write_pairs_csv(lists.pop("india_union_15"), f"{out}/india_union_15")
        for name, df in lists.items():
            write_list(df, f"{out}/{name}")
            written.append(read_list(spark, f"{out}/{name}", name))
    finally:
        for df in days.values():
            df.unpersist()
    pairs = read_pairs_csv(spark, f"{out}/india_union_15")
    written.append(pairs.select(F.lit("india_union_15").alias("list"), "label").distinct())
    return union_all(written)


def india_screen_job(spark: SparkSession, root: str, as_of=None, prev=None, out: str | None = None) -> DataFrame:
    """Whole daily India screen over BSE then NSE; returns the written ``list, label`` rows."""
    return run_india_job(spark, root, as_of, prev, out or job_output(spark, "india_screen_job", root))


def india_horizon_lists_job(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Indian 30-, 90- and 180-session movers, their union and its narrow days, for both exchanges.

    Returns the written ``list, label`` rows.
    """
    path = out or job_output(spark, "india_horizon_lists_job", root)
    day = as_date(as_of, INDIA_AS_OF)
    written = []
    for m in ("bse", "nse"):
        snap = _persisted(snapshot_of(market_indicators(spark, root, m, day, since=day), day))
        try:
            lists = {f"india_{m}_ma{h}_move": labels(snap, S.india_mover(h)) for h in S.INDIA_MOVERS}
            lists[f"india_{m}_combine"] = labels(snap, S.india_combined())
            lists[f"india_{m}_narrow_candles"] = narrow_movers(snap, is_us=False)
            for name, df in lists.items():
                write_list(df, f"{path}/{name}")
                written.append(read_list(spark, f"{path}/{name}", name))
        finally:
            snap.unpersist()
    return union_all(written)


# --- all markets -----------------------------------------------------------------

US_SCREENS = {
    "us_mover_15": S.us_mover_15,
    "us_mover_30": lambda: S.us_mover(30),
    "us_mover_90": lambda: S.us_mover(90),
    "us_mover_180": lambda: S.us_mover(180),
    "us_combined_universe": S.us_combined,
    "low_priced_runner": S.low_priced_runner,
    "penny_stock_runner": S.penny_stock_runner,
    "full_uptrend": S.full_uptrend,
    "best_stocks": S.best_stocks,
    "value_pullback": S.value_pullback,
    "narrow_day": S.narrow_day,
}
INDIA_SCREENS = {
    "india_mover_15": S.india_mover_15,
    "india_combined_universe": S.india_combined,
    "value_pullback": S.value_pullback,
    "narrow_day": S.narrow_day,
    "mover_10": S.mover_10,
}


def _tagged(df: DataFrame, market: str, screen: str) -> DataFrame:
    return df.select(F.lit(market).alias("market"), F.lit(screen).alias("screen"), "label")


def screen_names() -> list[tuple[str, str]]:
    """Market and screen of every list of ``all_screens``."""
    us, india = [*US_SCREENS, "float_rotation"], [*INDIA_SCREENS, "two_session_pattern"]
    lists = [(m, screen) for m, mkt in MARKETS.items() for screen in (us if mkt.is_us else india)]
    return [*lists, ("bse", "bse_only_movers")]


def all_screens(spark: SparkSession, root: str, us_as_of=None, india_as_of=None, prev=None) -> DataFrame:
    """Every screen of every market: ``market, screen, label`` (not written).

    Each market's indicator pass runs once: its gated rows of the run's
    date(s) are materialised first, then every screen filters those rows.
    """
    us_day = as_date(us_as_of, US_AS_OF)
    in_day, before = as_date(india_as_of, INDIA_AS_OF), as_date(prev, INDIA_PREV)
    shares = load_outstanding(spark, table_path(root, "outstanding_shares")).select(
        "symbol", "outstanding_exact", "outstanding"
    )
    frames = []
    for m in ("nyse", "nasdaq"):
        snap = _materialised(spark, snapshot_of(market_indicators(spark, root, m, us_day, since=us_day), us_day))
        for screen, cond in US_SCREENS.items():
            frames.append(_tagged(labels(snap, cond()), m, screen))
        frames.append(_tagged(labels(snap.join(shares, "symbol"), S.float_rotation()), m, "float_rotation"))
    movers = {}
    for m in ("bse", "nse"):
        two = _materialised(spark, india_days(spark, root, m, in_day, before))
        snap = two.filter(F.col("date1") == F.lit(in_day))
        for screen, cond in INDIA_SCREENS.items():
            frames.append(_tagged(labels(snap, cond()), m, screen))
        frames.append(_tagged(pattern_pairs(two, in_day, before), m, "two_session_pattern"))
        movers[m] = snap.filter(S.india_mover_15() & F.col("label").isNotNull()).select("isin", "label")
    frames.append(_tagged(only_in(movers["bse"], movers["nse"]), "bse", "bse_only_movers"))
    return union_all(frames)


def all_markets_watchlists(spark: SparkSession, root: str, us_as_of=None, india_as_of=None, prev=None,
                           out: str | None = None) -> DataFrame:
    """Run every screen of every market in one job and write each list to its own folder.

    All lists are written by one Spark job into ``<out>/market=<m>/screen=<s>/``;
    the indicator pass of each market is shared by all its screens.
    """
    path = out or job_output(spark, "all_markets_watchlists", root)
    rows = all_screens(spark, root, us_as_of, india_as_of, prev)
    rows.hint("rebalance", "market", "screen").write.mode("overwrite").partitionBy("market", "screen").text(path)
    for m, screen in screen_names():  # a list without a label has a folder too
        make_folder(spark, f"{path}/market={m}/screen={screen}")
    written = spark.read.text(path)
    if "market" not in written.columns:  # no list had a row
        return spark.createDataFrame([], "market string, screen string, label string")
    return written.select("market", "screen", F.col("value").alias("label"))


# --- export -----------------------------------------------------------------------

def snapshot_export(spark: SparkSession, root: str, market: str = "nyse", as_of=None,
                    out: str | None = None) -> DataFrame:
    """Write a market's liquid snapshot as a header CSV folder; returns its rows."""
    from barscope.plans.screening import liquid_snapshot

    mkt = _market(market)
    path = out or job_output(spark, f"snapshot_export_{mkt.name}", root)
    # stored first, so that the indicator pass keeps its tasks and runs once
    report = _materialised(spark, snapshot_report(liquid_snapshot(spark, root, mkt, as_of), mkt))
    write_report(report, path)
    return report.select("symbol", "date1", "close", "adr", "label")
