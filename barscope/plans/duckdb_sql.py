"""Reference statements of the queries in plain SQL (DuckDB dialect).

They restate each query in the most direct form — sliding ROWS frames,
DISTINCT, self-joins — over the raw tables registered as views under their
table names, with default parameters.  Tests run them on DuckDB and compare
with the Spark plans, which are built differently (running-sum differences,
doubled min/max frames, map-side reduction of loads).
"""

from __future__ import annotations

PREFIX = {"nyse": "nyse:", "nasdaq": "NASDAQ:", "bse": "BSE:", "nse": "NSE:"}
TABLE = {"nyse": "nyse_bars", "nasdaq": "nasdaq_bars", "bse": "bse_bars", "nse": "nse_bars"}
US_AS_OF, INDIA_AS_OF, INDIA_PREV = "2024-08-09", "2024-06-14", "2024-06-13"
SPANS = (10, 15, 20, 30, 60, 90, 180)


def _is_us(m: str) -> bool:
    return m in ("nyse", "nasdaq")


def clean_sql(m: str) -> str:
    """Clean bars: latest load per key, exact repeats once, conflicting keys dropped."""
    if _is_us(m):
        vals = "open, high, low, close, volume, preclose, pctchange"
        src = f"""SELECT symbol, date1, open, high, low, close, volume, preclose,
                 stockpctchange AS pctchange, loaded_at
          FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{8}}')
                               THEN try_strptime(date, '%Y%m%d')::DATE END AS date1
                FROM {TABLE[m]}) r
          WHERE date1 IS NOT NULL"""
    else:
        vals = "isin, open, high, low, close, volume, in_lacs, pctchange"
        src = f"SELECT symbol, date1, {vals}, loaded_at FROM {TABLE[m]} WHERE date1 IS NOT NULL"
    return f"""SELECT symbol, date1, {vals}, loaded_at FROM (
  SELECT * FROM (
    SELECT DISTINCT * FROM (
      SELECT * FROM ({src}) s
      QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY symbol, date1)
    ) l
  ) d
  QUALIFY count(*) OVER (PARTITION BY symbol, date1) = 1
) k"""


def _micro(x: str) -> str:
    """A decimal in integer millionths (the tables' values carry at most 6 decimals)."""
    return f"(({x}) * 1000000)::HUGEINT"


def _half_up_quotient(num: str, den: str, places: int) -> str:
    """num / den rounded half up to ``places`` decimals, exactly (num >= 0, den > 0)."""
    scale = 10 ** places
    q = f"((2 * {_micro(num)} * {scale} + {_micro(den)}) // (2 * {_micro(den)}))"
    return f"({q}::DECIMAL(38,0) * {1 / scale:.{places}f})"


def _half_up_mean(total: str, count: str, places: int) -> str:
    """total / count rounded half up, exactly; NULL when count is 0."""
    scale = 10 ** places
    q = f"((2 * {_micro(total)} * {scale} + {count} * 1000000) // (2 * {count} * 1000000))"
    return f"(CASE WHEN {count} > 0 THEN {q}::DECIMAL(38,0) * {1 / scale:.{places}f} END)"


def indicators_sql(m: str, as_of: str | None = None) -> str:
    """Every indicator of every clean bar, with sliding ROWS frames."""
    us = _is_us(m)
    clean = clean_sql(m)
    if as_of:
        clean = f"SELECT * FROM ({clean}) c0 WHERE date1 <= DATE '{as_of}'"
    frames = ", ".join(
        f"w{n} AS (PARTITION BY symbol ORDER BY date1 ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        for n in sorted({*SPANS, 50, 150})
    )
    inner = [
        f"{_half_up_mean(f'sum(close) OVER w{n}', f'count(close) OVER w{n}', 2)} AS ma{n}"
        for n in (10, 20, 50, 150)
    ]
    inner += [f"min(close) OVER w{n} AS min{n}, max(close) OVER w{n} AS max{n}" for n in SPANS]
    inner += [
        f"{_half_up_mean('sum(volume) OVER w10', 'count(volume) OVER w10', 2)} AS volume_ma10",
        "sum(range) OVER w20 AS avg_range",
    ]
    if us:
        inner.append("sum(volume) OVER w90 AS volume_sum90")
    else:
        inner += ["avg(in_lacs) OVER w20 AS ma20lacs",
                  "coalesce(sum(in_lacs) OVER w20 > 10 * count(in_lacs) OVER w20, false) AS liquid"]
    outer = ["avg_range * 5 - 100 AS adr"]
    outer += [
        f"CASE WHEN min{n} > 0 THEN {_half_up_quotient(f'max{n} - min{n}', f'min{n}', 6)} * 100 END AS pct{n}d"
        for n in SPANS
    ]
    outer += [f"CASE WHEN close > ma{n} THEN 1 ELSE 0 END AS above{n}" for n in (10, 20, 50, 150)]
    outer += [f"100 * (max{n} - close) / nullif(max{n}, 0) AS drawdown{n}" for n in (30, 90, 180)]
    lab = f"'{PREFIX[m]}' || symbol || ','"
    if not us:
        lab = f"replace(replace({lab}, '&', '_'), '-', '_')"
    outer.append(f"{lab} AS label")
    if us:
        outer += ["volume_ma10 * close AS dollar_volume",
                  "coalesce(volume_ma10 * close > 2000000, false) AS liquid"]
    day_range = f"CASE WHEN low > 0 THEN {_half_up_quotient('high', 'low', 6)} END"
    return f"""SELECT *, {', '.join(outer)} FROM (
  SELECT *, {', '.join(inner)}
  FROM (SELECT *, {day_range} AS range FROM ({clean}) c) b
  WINDOW {frames}
) i"""


def snapshot_sql(m: str, as_of: str | None = None) -> str:
    day = as_of or (US_AS_OF if _is_us(m) else INDIA_AS_OF)
    return f"SELECT * FROM ({indicators_sql(m, day)}) x WHERE date1 = DATE '{day}' AND liquid"


# Screen conditions over snapshot columns, as stated for each screen.
US_MOVER_15 = "close > min15 * 1.10 AND pct15d > 20 AND close >= 20"
US_MOVER_30 = ("close > min30 * 1.30 AND pct30d > 30 AND close >= ma150 AND drawdown30 < 10 "
               "AND adr >= 4.8 AND close >= 20")
US_MOVER_90 = ("close > min90 * 1.40 AND pct90d > 70 AND close >= ma150 AND drawdown90 < 20 "
               "AND adr >= 4.8 AND close >= 20")
US_MOVER_180 = ("close > min180 * 1.50 AND pct180d > 90 AND close >= ma150 AND drawdown180 < 40 "
                "AND adr >= 4.8 AND close >= 20")
LOW_PRICED_RUNNER = "pct30d > 50 AND adr >= 5 AND close >= ma150 AND close <= 5"
PENNY_STOCK_RUNNER = f"{LOW_PRICED_RUNNER} AND pct180d > 500"
FULL_UPTREND = "above10 = 1 AND above20 = 1 AND above50 = 1 AND above150 = 1 AND close > 9"
BEST_STOCKS = f"{FULL_UPTREND} AND adr >= 5"
VALUE_PULLBACK = "close <= ma10 AND close >= ma150 AND adr >= 3 AND close > 9"
NARROW_DAY = "pctchange > -1 AND pctchange < 1 AND close >= 5"
MOVER_10 = "close > min10 * 1.10 AND pct10d > 20 AND adr >= 4 AND close >= 9"
INDIA_MOVER_15 = "close > min15 * 1.10 AND pct15d > 20 AND close >= 9"
INDIA_LONG = {
    30: "close > min30 * 1.30 AND pct30d > 30",
    90: "close > min90 * 1.40 AND pct90d > 70",
    180: "close > min180 * 1.50 AND pct180d > 90",
}
INDIA_LONG_COMMON = "close >= ma150 AND adr >= 2 AND close >= 9"


def labels_sql(m: str, cond: str, as_of: str | None = None) -> str:
    return f"SELECT DISTINCT label FROM ({snapshot_sql(m, as_of)}) s WHERE ({cond}) AND label IS NOT NULL"


def us_combined_sql(m: str, as_of: str | None = None) -> str:
    return " UNION ".join(labels_sql(m, c, as_of) for c in (US_MOVER_30, US_MOVER_90, US_MOVER_180))


def india_long_sql(m: str, as_of: str | None = None) -> str:
    return " UNION ALL ".join(
        f"SELECT DISTINCT {h} AS horizon, label FROM ({snapshot_sql(m, as_of)}) s "
        f"WHERE {c} AND {INDIA_LONG_COMMON} AND label IS NOT NULL"
        for h, c in INDIA_LONG.items()
    )


def india_combined_sql(m: str, as_of: str | None = None) -> str:
    return f"SELECT DISTINCT label FROM ({india_long_sql(m, as_of)}) u"


def combined_sql(m: str, as_of: str | None = None) -> str:
    return us_combined_sql(m, as_of) if _is_us(m) else india_combined_sql(m, as_of)


def mover_15_cond(m: str) -> str:
    return US_MOVER_15 if _is_us(m) else INDIA_MOVER_15


def pattern_sql(m: str, as_of: str = INDIA_AS_OF, prev: str = INDIA_PREV) -> str:
    ind = indicators_sql(m, max(as_of, prev))
    return f"""SELECT DISTINCT t.label FROM ({ind}) t JOIN ({ind}) y ON t.symbol = y.symbol
WHERE t.date1 = DATE '{as_of}' AND y.date1 = DATE '{prev}' AND t.liquid AND y.liquid
  AND y.close > t.open AND y.open - y.close > 0 AND 2 * t.close >= 2 * y.close + (y.open - y.close)
  AND t.close > 5 AND t.adr > 3 AND t.label IS NOT NULL"""


def _bands_sql(m: str) -> str:
    low, other = {"nyse": ("above10 = 1 AND above20 = 1 AND above50 = 1 AND above150 = 1",
                           "above20 = 1 AND above50 = 1 AND above150 = 1"),
                  "nasdaq": ("above20 = 1 AND above50 = 1 AND above150 = 1",
                             "above50 = 1 AND above150 = 1")}[m]
    bands = [
        ("best_under10", "close <= 10 AND pct90d >= 70", low),
        ("best_under30", "close > 10 AND close <= 30 AND pct90d >= 70", other),
        ("best_under50", "close > 30 AND close <= 50 AND pct90d >= 70", other),
        ("best_under100", "close > 50 AND close <= 100 AND pct90d >= 60", other),
        ("best_above100", "close > 100 AND pct90d >= 50", other),
    ]
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{b}' AS band, label FROM ({snapshot_sql(m)}) s "
        f"WHERE {c} AND {f} AND adr >= 5 AND label IS NOT NULL"
        for b, c, f in bands
    )


SHARES_SQL = """SELECT symbol, outstanding AS outstanding_text,
  CASE WHEN regexp_full_match(trim(outstanding, ' \t\n\r'),
                              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(outstanding, ' \t\n\r') AS DOUBLE) END AS outstanding
FROM outstanding_shares"""


def _breadth_us(m: str) -> str:
    return f"""SELECT '{m}' AS market, DATE '{US_AS_OF}' AS as_of,
  count(*) FILTER (WHERE close > 5) AS total,
  count(*) FILTER (WHERE above10 = 1 AND above20 = 1 AND above50 = 1 AND above150 = 1) AS above_10_20_50_150,
  count(*) FILTER (WHERE above20 = 1 AND above50 = 1 AND above150 = 1) AS above_20_50_150,
  count(*) FILTER (WHERE above50 = 1 AND above150 = 1) AS above_50_150,
  count(*) FILTER (WHERE {FULL_UPTREND}) AS full_uptrend
FROM ({snapshot_sql(m)}) s"""


def _breadth_history_us(m: str) -> str:
    return f"""SELECT '{m}' AS market, date1,
  count(*) FILTER (WHERE liquid AND close > 5) AS total,
  count(*) FILTER (WHERE liquid AND above10 = 1 AND above20 = 1 AND above50 = 1 AND above150 = 1) AS above_10_20_50_150,
  count(*) FILTER (WHERE liquid AND above20 = 1 AND above50 = 1 AND above150 = 1) AS above_20_50_150,
  count(*) FILTER (WHERE liquid AND above50 = 1 AND above150 = 1) AS above_50_150,
  count(*) FILTER (WHERE liquid AND {FULL_UPTREND}) AS full_uptrend
FROM ({indicators_sql(m)}) s GROUP BY date1"""


def _breadth_history_india(m: str) -> str:
    return f"""SELECT '{m}' AS market, date1,
  count(*) FILTER (WHERE liquid AND close > 5) AS total,
  count(*) FILTER (WHERE liquid AND above10 = 1) AS above10,
  count(*) FILTER (WHERE liquid AND above20 = 1) AS above20,
  count(*) FILTER (WHERE liquid AND above50 = 1) AS above50
FROM ({indicators_sql(m)}) s GROUP BY date1"""


def _raw_valid_us(m: str) -> str:
    return f"""SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{8}}')
                     THEN try_strptime(date, '%Y%m%d')::DATE END AS date1 FROM {TABLE[m]}"""


def _duplicates(m: str) -> str:
    if _is_us(m):
        src, vals = _raw_valid_us(m), "date, open, high, low, close, volume, preclose, stockpctchange"
    else:
        src, vals = f"SELECT * FROM {TABLE[m]}", "isin, open, high, low, close, volume, in_lacs, pctchange"
    return f"""SELECT '{m}' AS market, symbol, date1, count(*) AS n_rows,
  count(DISTINCT ({vals})) AS n_versions, max(loaded_at) AS last_load
FROM ({src}) r WHERE date1 IS NOT NULL GROUP BY symbol, date1 HAVING count(*) > 1"""


def _history_mover_15(m: str) -> str:
    return (f"SELECT DISTINCT '{m}' AS market, date1, label FROM ({indicators_sql(m)}) s "
            f"WHERE liquid AND {mover_15_cond(m)} AND label IS NOT NULL")


def _pattern_history(m: str) -> str:
    ind = indicators_sql(m)
    return f"""WITH ind AS ({ind}),
sessions AS (SELECT date1, lag(date1) OVER (ORDER BY date1) AS prev FROM (SELECT DISTINCT date1 FROM ind) d)
SELECT DISTINCT t.date1, t.label FROM ind t JOIN sessions s ON t.date1 = s.date1
JOIN ind y ON y.symbol = t.symbol AND y.date1 = s.prev
WHERE t.liquid AND y.liquid AND y.close > t.open AND y.open - y.close > 0
  AND 2 * t.close >= 2 * y.close + (y.open - y.close) AND t.close > 5 AND t.adr > 3 AND t.label IS NOT NULL"""


def _job_us(m: str) -> str:
    lists = [(f"{m}_million", labels_sql(m, LOW_PRICED_RUNNER)),
             (f"{m}_ma15_move", labels_sql(m, US_MOVER_15)),
             (f"{m}_combine", us_combined_sql(m)),
             (f"{m}_best_stocks", labels_sql(m, BEST_STOCKS))]
    return " UNION ALL ".join(f"SELECT '{n}' AS list, label FROM ({q}) x" for n, q in lists)


def _bse_only() -> str:
    return f"""SELECT DISTINCT b.label FROM ({snapshot_sql('bse')}) b
WHERE {INDIA_MOVER_15} AND b.label IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({snapshot_sql('nse')}) n WHERE {INDIA_MOVER_15.replace('close', 'n.close').replace('min15', 'n.min15').replace('pct15d', 'n.pct15d')}
    AND n.isin = b.isin)"""


def _union_15() -> str:
    return " UNION ".join(
        f"SELECT symbol, label FROM ({snapshot_sql(m)}) s WHERE {INDIA_MOVER_15} AND label IS NOT NULL"
        for m in ("bse", "nse")
    )


def _job_india() -> str:
    lists = [("india_bse_ma10_move", labels_sql("bse", INDIA_MOVER_15)),
             ("india_bse_pattern_screener", pattern_sql("bse")),
             ("india_bse_ma10_move_filtered", _bse_only()),
             ("india_nse_ma10_move", labels_sql("nse", INDIA_MOVER_15)),
             ("india_nse_pattern_screener", pattern_sql("nse")),
             ("india_union_15", f"SELECT DISTINCT label FROM ({_union_15()}) u")]
    return " UNION ALL ".join(f"SELECT '{n}' AS list, label FROM ({q}) x" for n, q in lists)


def _new_entries(m: str) -> str:
    day = US_AS_OF if _is_us(m) else INDIA_AS_OF
    ind = indicators_sql(m, day)
    cond = mover_15_cond(m)
    return f"""WITH ind AS ({ind}), p AS (SELECT max(date1) AS prev FROM ind WHERE date1 < DATE '{day}')
SELECT DISTINCT label FROM ind WHERE date1 = DATE '{day}' AND liquid AND {cond} AND label IS NOT NULL
EXCEPT SELECT label FROM ind, p WHERE date1 = p.prev AND liquid AND {cond}"""


def _float_rotation(m: str) -> str:
    return f"""SELECT DISTINCT s.label FROM ({snapshot_sql(m)}) s JOIN ({SHARES_SQL}) o ON o.symbol = s.symbol
WHERE o.outstanding > 0 AND s.volume_sum90 <> 0 AND o.outstanding / s.volume_sum90 < 1.42
  AND s.close > 9 AND s.close >= s.ma150 AND s.label IS NOT NULL"""


def _feature_history() -> str:
    parts = []
    for m in TABLE:
        liq = "dollar_volume" if _is_us(m) else "ma20lacs"
        parts.append(
            f"SELECT '{m}' AS market, symbol, date1, close, ma10, ma20, ma50, ma150, adr, pct15d, pct30d, "
            f"pct90d, pct180d, {liq} AS liquidity, label FROM ({indicators_sql(m)}) i"
        )
    return " UNION ALL ".join(parts)


def _all_markets() -> str:
    parts = []
    for m in ("nyse", "nasdaq"):
        screens = {
            "us_mover_15": US_MOVER_15, "us_mover_30": US_MOVER_30, "us_mover_90": US_MOVER_90,
            "us_mover_180": US_MOVER_180, "low_priced_runner": LOW_PRICED_RUNNER,
            "penny_stock_runner": PENNY_STOCK_RUNNER, "full_uptrend": FULL_UPTREND,
            "best_stocks": BEST_STOCKS, "value_pullback": VALUE_PULLBACK, "narrow_day": NARROW_DAY,
        }
        for s, c in screens.items():
            parts.append(f"SELECT '{m}' AS market, '{s}' AS screen, label FROM ({labels_sql(m, c)}) x")
        parts.append(f"SELECT '{m}', 'us_combined_universe', label FROM ({us_combined_sql(m)}) x")
        parts.append(f"SELECT '{m}', 'float_rotation', label FROM ({_float_rotation(m)}) x")
    for m in ("bse", "nse"):
        screens = {"india_mover_15": INDIA_MOVER_15, "value_pullback": VALUE_PULLBACK,
                   "narrow_day": NARROW_DAY, "mover_10": MOVER_10}
        for s, c in screens.items():
            parts.append(f"SELECT '{m}', '{s}', label FROM ({labels_sql(m, c)}) x")
        parts.append(f"SELECT '{m}', 'india_combined_universe', label FROM ({india_combined_sql(m)}) x")
        parts.append(f"SELECT '{m}', 'two_session_pattern', label FROM ({pattern_sql(m)}) x")
    parts.append(f"SELECT 'bse', 'bse_only_movers', label FROM ({_bse_only()}) x")
    return " UNION ALL ".join(parts)


CLEAN_US_BARS_SQL = clean_sql("nyse")
CLEAN_INDIA_BARS_SQL = f"""SELECT symbol, isin, date1, open, high, low, close, volume, in_lacs, pctchange, loaded_at
FROM ({clean_sql('bse')}) c"""
MOVING_AVERAGES_SQL = f"SELECT symbol, date1, ma10, ma20, ma50, ma150 FROM ({indicators_sql('nyse')}) i"
VOLUME_LIQUIDITY_SQL = (f"SELECT symbol, date1, volume_ma10, volume_sum90, dollar_volume "
                        f"FROM ({indicators_sql('nyse')}) i")
INDIA_TURNOVER_AVERAGE_SQL = f"SELECT symbol, date1, ma20lacs, volume_ma10 FROM ({indicators_sql('bse')}) i"
AVERAGE_DAILY_RANGE_SQL = f"SELECT symbol, date1, range, avg_range, adr FROM ({indicators_sql('nyse')}) i"
TRAILING_HIGH_LOW_SQL = (f"SELECT symbol, date1, {', '.join(f'min{n}, max{n}' for n in SPANS)} "
                         f"FROM ({indicators_sql('nyse')}) i")
RANGE_PERCENTAGES_SQL = (f"SELECT symbol, date1, {', '.join(f'pct{n}d' for n in SPANS)} "
                         f"FROM ({indicators_sql('nyse')}) i")
DRAWDOWN_FROM_HIGH_SQL = (f"SELECT symbol, date1, drawdown30, drawdown90, drawdown180 "
                          f"FROM ({indicators_sql('nyse')}) i")
ABOVE_AVERAGE_FLAGS_SQL = (f"SELECT symbol, date1, above10, above20, above50, above150 "
                           f"FROM ({indicators_sql('nyse')}) i")
WATCHLIST_LABELS_SQL = (f"SELECT DISTINCT 'nyse' AS market, symbol, 'nyse:' || symbol || ',' AS label "
                        f"FROM ({clean_sql('nyse')}) c")
US_LIQUID_SNAPSHOT_SQL = (f"SELECT symbol, date1, close, ma10, ma20, ma50, ma150, dollar_volume, adr, "
                          f"pct15d, pct30d, pct90d, pct180d, drawdown30, label FROM ({snapshot_sql('nyse')}) s")
INDIA_LIQUID_SNAPSHOT_SQL = (f"SELECT symbol, isin, date1, open, close, pctchange, ma10, ma150, ma20lacs, adr, "
                             f"pct15d, pct30d, pct90d, pct180d, label FROM ({snapshot_sql('bse')}) s")
US_MOVER_15_SQL = labels_sql("nyse", US_MOVER_15)
US_MOVER_30_SQL = labels_sql("nyse", US_MOVER_30)
US_MOVER_90_SQL = labels_sql("nyse", US_MOVER_90)
US_MOVER_180_SQL = labels_sql("nyse", US_MOVER_180)
US_COMBINED_UNIVERSE_SQL = us_combined_sql("nyse")
LOW_PRICED_RUNNER_SQL = labels_sql("nyse", LOW_PRICED_RUNNER)
PENNY_STOCK_RUNNER_SQL = labels_sql("nyse", PENNY_STOCK_RUNNER)
FULL_UPTREND_SQL = labels_sql("nyse", FULL_UPTREND)
BEST_STOCKS_SQL = labels_sql("nyse", BEST_STOCKS)
BEST_BY_PRICE_BAND_SQL = _bands_sql("nyse")
FLOAT_ROTATION_SQL = _float_rotation("nyse")
VALUE_PULLBACK_SQL = labels_sql("nyse", VALUE_PULLBACK)
NARROW_DAY_SQL = labels_sql("nyse", NARROW_DAY)
MOVER_10_SQL = labels_sql("nse", MOVER_10)
NARROW_DAYS_IN_UNIVERSE_SQL = (f"SELECT label FROM ({labels_sql('nyse', NARROW_DAY)}) n "
                               f"INTERSECT SELECT label FROM ({us_combined_sql('nyse')}) u")
NEW_MOVER_ENTRIES_SQL = _new_entries("nyse")
INDIA_MOVER_15_SQL = labels_sql("bse", INDIA_MOVER_15)
INDIA_LONG_MOVERS_SQL = india_long_sql("bse")
INDIA_COMBINED_UNIVERSE_SQL = india_combined_sql("bse")
BSE_ONLY_MOVERS_SQL = _bse_only()
INDIA_UNION_15_SQL = _union_15()
TWO_SESSION_PATTERN_SQL = pattern_sql("bse")
US_MARKET_BREADTH_SQL = _breadth_us("nyse")
INDIA_MARKET_BREADTH_SQL = f"""SELECT 'bse' AS market, DATE '{INDIA_AS_OF}' AS as_of,
  count(*) FILTER (WHERE close > 5) AS total, count(*) FILTER (WHERE above10 = 1) AS above10,
  count(*) FILTER (WHERE above20 = 1) AS above20, count(*) FILTER (WHERE above50 = 1) AS above50
FROM ({snapshot_sql('bse')}) s"""
OUTSTANDING_SHARES_LOAD_SQL = SHARES_SQL
DUPLICATE_BAR_KEYS_SQL = " UNION ALL ".join(_duplicates(m) for m in TABLE)
DAY_CHANGE_CONSISTENCY_SQL = f"""SELECT symbol, date1, pctchange, 100 * (close / preclose - 1) AS expected
FROM ({clean_sql('nyse')}) c
WHERE close IS NOT NULL AND preclose IS NOT NULL AND preclose <> 0 AND pctchange IS NOT NULL
  AND abs(pctchange - 100 * (close / preclose - 1)) > 0.0001"""
MARKET_BREADTH_HISTORY_SQL = " UNION ALL ".join(_breadth_history_us(m) for m in ("nyse", "nasdaq"))
INDIA_BREADTH_HISTORY_SQL = " UNION ALL ".join(_breadth_history_india(m) for m in ("bse", "nse"))
MOVER_15_HISTORY_SQL = " UNION ALL ".join(_history_mover_15(m) for m in TABLE)
PATTERN_HISTORY_SQL = _pattern_history("bse")
FEATURE_HISTORY_SQL = _feature_history()
SNAPSHOT_EXPORT_SQL = f"SELECT symbol, date1, close, adr, label FROM ({snapshot_sql('nyse')}) s"
NYSE_SCREEN_JOB_SQL = _job_us("nyse")
NASDAQ_SCREEN_JOB_SQL = _job_us("nasdaq")
INDIA_SCREEN_JOB_SQL = _job_india()
ALL_MARKETS_WATCHLISTS_SQL = _all_markets()


def _backfill(m: str, start: str = "2024-07-01", end: str = "2024-08-30") -> str:
    ind = indicators_sql(m, end)
    lists = [(f"{m}_million", LOW_PRICED_RUNNER), (f"{m}_ma15_move", US_MOVER_15),
             (f"{m}_combine", f"(({US_MOVER_30}) OR ({US_MOVER_90}) OR ({US_MOVER_180}))"),
             (f"{m}_best_stocks", BEST_STOCKS)]
    return " UNION ".join(
        f"SELECT date1 AS as_of, '{n}' AS list, label FROM ({ind}) i WHERE liquid AND ({c}) "
        f"AND label IS NOT NULL AND date1 BETWEEN DATE '{start}' AND DATE '{end}'"
        for n, c in lists
    )


BACKFILL_DAILY_WATCHLISTS_SQL = _backfill("nyse")


def _raw_audit(m: str) -> str:
    """Raw rows of a market: the date text, the session date (NULL unless valid) and the values."""
    if _is_us(m):
        return f"""SELECT symbol, date AS date_text,
  CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime(date, '%Y%m%d')::DATE END AS date1,
  open, high, low, close, volume, preclose, stockpctchange AS pctchange, loaded_at FROM {TABLE[m]}"""
    return f"""SELECT symbol, strftime(date1, '%Y-%m-%d') AS date_text, date1,
  isin, open, high, low, close, volume, in_lacs, pctchange, loaded_at FROM {TABLE[m]}"""


def _conflict_instants(m: str) -> str:
    """(symbol, date1, loaded_at) of keys whose latest instant holds more than one different row."""
    return f"""SELECT symbol, date1, loaded_at FROM (
  SELECT * FROM (SELECT DISTINCT * FROM ({_raw_audit(m)}) r WHERE date1 IS NOT NULL) d
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY symbol, date1)
) l GROUP BY symbol, date1, loaded_at HAVING count(*) > 1"""


def _rejects(m: str) -> str:
    raw = _raw_audit(m)
    return f"""SELECT '{m}' AS market, symbol, date_text, loaded_at, 'bad_date' AS reason
FROM ({raw}) r WHERE date1 IS NULL
UNION ALL
SELECT '{m}' AS market, r.symbol, r.date_text, r.loaded_at, 'conflict' AS reason
FROM ({raw}) r JOIN ({_conflict_instants(m)}) c
  ON r.symbol = c.symbol AND r.date1 = c.date1 AND r.loaded_at = c.loaded_at"""


def _quality(m: str) -> str:
    raw, clean, conflicts = _raw_audit(m), clean_sql(m), _conflict_instants(m)
    rest = f"""SELECT r.* FROM ({raw}) r WHERE r.date1 IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({conflicts}) c WHERE c.symbol = r.symbol AND c.date1 = r.date1 AND c.loaded_at = r.loaded_at)"""
    distinct_rest = f"SELECT count(*) FROM (SELECT DISTINCT * FROM ({rest}) x) y"
    return f"""SELECT '{m}' AS market,
  (SELECT count(*) FROM ({raw}) r) AS raw_rows,
  (SELECT count(*) FROM ({rest}) x) - ({distinct_rest}) AS exact_repeats,
  ({distinct_rest}) - (SELECT count(*) FROM ({clean}) k) AS superseded,
  (SELECT count(*) FROM ({raw}) r WHERE date1 IS NULL) AS bad_dates,
  (SELECT count(*) FROM ({raw}) r JOIN ({conflicts}) c
     ON r.symbol = c.symbol AND r.date1 = c.date1 AND r.loaded_at = c.loaded_at) AS conflicts,
  (SELECT count(*) FROM ({clean}) k) AS clean_rows,
  (SELECT count(*) FILTER (WHERE close IS NULL) FROM ({clean}) k) AS null_close,
  (SELECT count(*) FILTER (WHERE volume IS NULL) FROM ({clean}) k) AS null_volume,
  (SELECT count(*) FILTER (WHERE low = 0) FROM ({clean}) k) AS zero_low"""


BAR_REJECTS_SQL = " UNION ALL ".join(_rejects(m) for m in TABLE)
BAR_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality(m) for m in TABLE)


def _gaps(m: str) -> str:
    return f"""SELECT '{m}' AS market, symbol, min(date1) AS gap_start, max(date1) AS gap_end, count(*) AS missing
FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY date1) AS run
  FROM (SELECT r.symbol, s.date1, s.n
    FROM (SELECT symbol, min(date1) AS a, max(date1) AS b FROM ({clean_sql(m)}) c GROUP BY symbol) r
    JOIN (SELECT date1, row_number() OVER (ORDER BY date1) AS n FROM (SELECT DISTINCT date1 FROM ({clean_sql(m)}) c) d) s
      ON s.date1 BETWEEN r.a AND r.b
    ANTI JOIN ({clean_sql(m)}) c ON c.symbol = r.symbol AND c.date1 = s.date1) x) y
GROUP BY symbol, run"""


BAR_GAPS_SQL = " UNION ALL ".join(_gaps(m) for m in TABLE)

INDIA_LISTING_LINKS_SQL = f"""WITH RECURSIVE bars AS MATERIALIZED (
  SELECT 'bse' AS market, symbol, isin, date1 FROM ({clean_sql('bse')}) b
  UNION ALL SELECT 'nse', symbol, isin, date1 FROM ({clean_sql('nse')}) n),
held AS MATERIALIZED (SELECT DISTINCT market, symbol, isin FROM bars WHERE isin <> ''),
reach AS (
  SELECT market, symbol, isin FROM held
  UNION SELECT r.market, r.symbol, far.isin FROM reach r
  JOIN held near ON near.isin = r.isin JOIN held far ON far.market = near.market AND far.symbol = near.symbol),
company AS (SELECT market, symbol, min(isin) AS company FROM reach GROUP BY ALL)
SELECT b.market, b.symbol, company,
  CASE WHEN company IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY company) END AS listings, first_session, last_session
FROM (SELECT market, symbol, min(date1) AS first_session, max(date1) AS last_session FROM bars GROUP BY ALL) b
LEFT JOIN company c ON c.market = b.market AND c.symbol = b.symbol"""

INDIA_HORIZON_LISTS_JOB_SQL = " UNION ALL ".join(
    f"""SELECT 'india_{m}_ma' || horizon || '_move' AS list, label FROM ({india_long_sql(m)}) h
UNION ALL SELECT 'india_{m}_combine', label FROM ({india_combined_sql(m)}) c
UNION ALL SELECT 'india_{m}_narrow_candles', label FROM ({labels_sql(m, NARROW_DAY)}) n
WHERE label IN (SELECT label FROM ({india_combined_sql(m)}) c)"""
    for m in ("bse", "nse")
)


def _later(m: str, bars: tuple[int, ...]) -> str:
    """Liquid bars with the percent gain after so many bars, as ``gain<bars>``."""
    gains = ", ".join(
        f"CASE WHEN close > 0 THEN 100 * (lead(close, {h}) OVER (PARTITION BY symbol ORDER BY date1)::DOUBLE "
        f"/ close::DOUBLE - 1) END AS gain{h}" for h in bars
    )
    return f"SELECT * FROM (SELECT *, {gains} FROM ({indicators_sql(m)}) i) l WHERE liquid"


def followed_conditions(m: str) -> dict[str, str]:
    """Conditions of the watch-lists that are followed over the history, by the name of their screen."""
    us = {
        "us_mover_15": US_MOVER_15,
        "us_combined_universe": f"({US_MOVER_30}) OR ({US_MOVER_90}) OR ({US_MOVER_180})",
        "low_priced_runner": LOW_PRICED_RUNNER,
        "best_stocks": BEST_STOCKS,
    }
    india = {
        "india_mover_15": INDIA_MOVER_15,
        "india_combined_universe": f"({' OR '.join(INDIA_LONG.values())}) AND {INDIA_LONG_COMMON}",
    }
    return us if _is_us(m) else india


def _backtest(m: str) -> str:
    holds = (10, 20, 50)
    parts = [
        f"""SELECT '{m}' AS market, '{name}' AS screen, {h} AS h, count(*) FILTER (picked) AS picks,
  count(gain) FILTER (picked) AS measured, count(*) FILTER (picked AND gain > 0) AS wins,
  avg(gain) FILTER (picked) AS mean_return, avg(gain - usual) FILTER (picked) AS mean_excess
FROM (SELECT coalesce({cond}, false) AS picked, gain{h} AS gain, avg(gain{h}) OVER (PARTITION BY date1) AS usual FROM later_{m}) g"""
        for name, cond in followed_conditions(m).items() for h in holds
    ]
    return " UNION ALL ".join(parts)


SCREEN_BACKTEST_SQL = "WITH " + ", ".join(f"later_{m} AS MATERIALIZED ({_later(m, (10, 20, 50))})" for m in TABLE) + (
    " " + " UNION ALL ".join(_backtest(m) for m in TABLE)
)


def _sweep(m: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{m}' AS market, {n} AS frame, rise, spread, count(symbol) AS picks, count(DISTINCT symbol) AS symbols,
  avg(gain20) AS mean_return
FROM (SELECT unnest([10, 30, 40, 50]) AS rise) r CROSS JOIN (SELECT unnest([20, 30, 70, 90]) AS spread) s
LEFT JOIN later_{m} ON close * 100 > (100 + rise) * min{n} AND pct{n}d > spread AND close >= {20 if _is_us(m) else 9}
GROUP BY rise, spread"""
        for n in (10, 15, 30, 90, 180)
    )


MOVER_THRESHOLD_SWEEP_SQL = "WITH " + ", ".join(f"later_{m} AS MATERIALIZED ({_later(m, (20,))})" for m in TABLE) + (
    " " + " UNION ALL ".join(_sweep(m) for m in TABLE)
)


def _listed(rows: str, m: str, label: str = "label") -> str:
    return " UNION ".join(
        f"SELECT '{m}' AS market, '{name}' AS screen, date1, {label} AS label FROM {rows} WHERE liquid AND label IS NOT NULL AND ({cond})"
        for name, cond in followed_conditions(m).items()
    )


def _seen_then(m: str) -> str:
    """Indicators of every session from what was loaded by its end; each view is a symbol of its own, ``<symbol>@<date>``."""
    day = "try_strptime(date, '%Y%m%d')::DATE" if _is_us(m) else "date1"
    loads = f"""(SELECT b.* REPLACE (b.symbol || '@' || d.day AS symbol) FROM {TABLE[m]} b
      JOIN (SELECT DISTINCT symbol, {day} AS day FROM {TABLE[m]}) d ON b.symbol = d.symbol AND b.loaded_at < d.day + INTERVAL 1 DAY)"""
    return f"SELECT * FROM ({indicators_sql(m).replace(TABLE[m], loads)}) v WHERE symbol LIKE '%@' || date1"


# each session's lists from two sets of loads: all, and those that had arrived by the end of the day
WATCHLIST_RESTATEMENTS_SQL = "WITH " + ", ".join(
    f"now_{m} AS MATERIALIZED ({indicators_sql(m)}), then_{m} AS MATERIALIZED ({_seen_then(m)})" for m in TABLE
) + ", now_lists AS (" + " UNION ".join(_listed(f"now_{m}", m) for m in TABLE) + "), then_lists AS (" + " UNION ".join(
    _listed(f"then_{m}", m, "regexp_replace(label, '@[^,]*', '')") for m in TABLE
) + """) SELECT *, 'added' AS change FROM (FROM now_lists EXCEPT FROM then_lists) a
UNION ALL SELECT *, 'dropped' FROM (FROM then_lists EXCEPT FROM now_lists) d"""


SESSION_LEADERS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS market, date1, rank::INT AS rank, symbol, label, pctchange::DOUBLE AS pctchange,
  count(*) OVER (PARTITION BY symbol ORDER BY date1) AS times
FROM (SELECT *, row_number() OVER (PARTITION BY date1 ORDER BY pctchange DESC, symbol) AS rank
      FROM ({indicators_sql(m)}) i WHERE liquid AND pctchange IS NOT NULL) r WHERE rank <= 10"""
    for m in TABLE
)

YEARLY_HIGH_LOW_BREADTH_SQL = "WITH " + ", ".join(f"bars_{m} AS MATERIALIZED ({indicators_sql(m)})" for m in TABLE) + " UNION ALL ".join(
    f"""{" " if i == 0 else ""}SELECT '{m}' AS market, date1, count(*) FILTER (ok) AS measured,
  count(*) FILTER (ok AND close > top) AS highs, count(*) FILTER (ok AND close < bottom) AS lows
FROM (SELECT b.date1, b.close, max(y.close) AS top, min(y.close) AS bottom,
        b.liquid AND b.close IS NOT NULL AND count(y.close) > 0
        AND EXISTS (FROM bars_{m} o WHERE o.symbol = b.symbol AND o.date1 <= b.date1 - INTERVAL 1 YEAR) AS ok
      FROM bars_{m} b LEFT JOIN bars_{m} y
        ON y.symbol = b.symbol AND y.date1 < b.date1 AND y.date1 >= b.date1 - INTERVAL 1 YEAR
      GROUP BY b.symbol, b.date1, b.close, b.liquid) y GROUP BY date1"""
    for i, m in enumerate(TABLE)
)

# exact counts; the query's are estimates
MONTHLY_BREADTH_CUBE_SQL = "SELECT coalesce(market, 'all') AS market, coalesce(band, 'all') AS band, coalesce(month, 'all') AS month, " + (
    "count(*) AS bars, count(DISTINCT name)::DOUBLE AS symbols, count(DISTINCT name) FILTER (above50 = 1 AND above150 = 1)::DOUBLE AS uptrend_symbols FROM ("
) + " UNION ALL ".join(
    f"""SELECT '{m}' AS market, '{m}' || symbol AS name, strftime(date1, '%Y-%m') AS month, above50, above150,
  CASE WHEN close <= 10 THEN 'under10' WHEN close <= 30 THEN 'under30' WHEN close <= 50 THEN 'under50' WHEN close <= 100 THEN 'under100' ELSE 'above100' END AS band
FROM ({indicators_sql(m)}) i WHERE liquid AND close IS NOT NULL"""
    for m in TABLE
) + ") r GROUP BY CUBE (market, band, month)"

BARS_BY_SYMBOL_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS market, symbol, date1, " + ", ".join(f"{c}::DOUBLE AS {c}" for c in ("ma10", "ma20", "ma50", "ma150", "adr", *(f"pct{n}d" for n in SPANS)))
    + f" FROM ({indicators_sql(m)}) i" for m in TABLE
)


def _bases(m: str) -> str:
    pick = followed_conditions(m)["us_combined_universe" if _is_us(m) else "india_combined_universe"]
    return f"""SELECT '{m}' AS market, symbol, base_start, base_end, bars, top::DOUBLE AS top, bottom::DOUBLE AS bottom,
  CASE WHEN way IS NULL THEN 'open' WHEN way.up THEN 'up' ELSE 'down' END AS outcome, way.date1 AS left_on
FROM (SELECT *, (SELECT min({{'date1': l.date1, 'up': l.close > r.top}}) FROM bars_{m} l
        WHERE l.symbol = r.symbol AND l.date1 > r.base_end AND (l.close > r.top OR l.close < r.bottom)) AS way
  FROM (SELECT symbol, min(date1) AS base_start, max(date1) AS base_end, count(*) AS bars, max(close) AS top, min(close) AS bottom
    FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY date1) AS run
          FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date1) AS n FROM bars_{m}) b WHERE {NARROW_DAY}) k
    GROUP BY symbol, run HAVING count(*) >= 3 AND arg_min(coalesce(liquid AND ({pick}), false), date1)) r) w"""


NARROW_BASE_OUTCOMES_SQL = "WITH " + ", ".join(f"bars_{m} AS MATERIALIZED ({indicators_sql(m)})" for m in TABLE) + (
    " " + " UNION ALL ".join(_bases(m) for m in TABLE)
)


def _trades(m: str) -> str:
    """Walks from trade to trade: the first pick, then each time the first one from the last sale on."""
    picks = " UNION ALL ".join(
        f"SELECT '{name}' AS screen, symbol, date1 FROM bars_{m} WHERE liquid AND ({cond})" for name, cond in followed_conditions(m).items()
    )
    return f"""picks_{m} AS MATERIALIZED (
  SELECT screen, symbol, date1 AS signal_date, buy.date1 AS buy_date, buy.open AS buy_price, sell.date1 AS sell_date, sell.open AS sell_price
  FROM (SELECT *, (SELECT min({{'date1': s.date1, 'open': s.open}}) FROM bars_{m} s WHERE s.symbol = e.symbol AND s.date1 > fall AND s.open > 0) AS sell
    FROM (SELECT *, (SELECT min(x.date1) FROM bars_{m} x WHERE x.symbol = b.symbol AND x.date1 >= buy.date1 AND x.below) AS fall
      FROM (SELECT *, (SELECT min({{'date1': o.date1, 'open': o.open}}) FROM bars_{m} o WHERE o.symbol = p.symbol AND o.date1 > p.date1 AND o.open > 0) AS buy
            FROM ({picks}) p) b WHERE buy IS NOT NULL) e) t),
trades_{m} AS (
  SELECT * FROM picks_{m} QUALIFY row_number() OVER (PARTITION BY screen, symbol ORDER BY signal_date) = 1
  UNION ALL
  SELECT p.* FROM trades_{m} t JOIN picks_{m} p ON p.screen = t.screen AND p.symbol = t.symbol AND p.signal_date >= t.sell_date
  QUALIFY row_number() OVER (PARTITION BY p.screen, p.symbol ORDER BY p.signal_date) = 1)"""


WATCHLIST_TRADES_SQL = "WITH RECURSIVE " + ", ".join(
    f"""bars_{m} AS MATERIALIZED (SELECT *, {_micro('close')} * count(close) OVER t < {_micro('sum(close) OVER t')} AS below
  FROM ({indicators_sql(m)}) i WINDOW t AS (PARTITION BY symbol ORDER BY date1 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)), {_trades(m)}"""
    for m in TABLE
) + " " + " UNION ALL ".join(
    f"""SELECT '{m}' AS market, screen, symbol, signal_date, buy_date, buy_price::DOUBLE AS buy_price, sell_date, sell_price::DOUBLE AS sell_price,
  100 * (sell_price::DOUBLE / buy_price::DOUBLE - 1) AS return_pct FROM trades_{m}""" for m in TABLE
)
