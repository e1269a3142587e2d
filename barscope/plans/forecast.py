"""How likely a new 15-session mover is to go on rising, learned from what earlier ones did."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import MARKETS, Market, as_date
from barscope.operators import screens as S
from barscope.operators.indicators import by_symbol
from barscope.plans.bars import market_indicators
from barscope.plans.sinks import union_all
from barscope.session import shared_dir

#: A pick rose if its close so many bars later is higher.
BARS_AHEAD = 20

#: Levels that a pick's close is measured from.
LEVELS = ("ma10", "ma20", "ma50", "ma150", "min15", "max15", "min30", "max30")

#: Weight of the belief that no trait matters, in picks.
PRIOR_PICKS = 1000

#: No chance is given beyond these.
LEAST, MOST = 0.05, 0.95


def traits() -> list[Column]:
    """What the forecast looks at, all known on the evening of the pick: distances in usual days' ranges, and that range."""
    day = F.greatest(F.col("adr").cast("double"), F.lit(1.0))
    percents = [100 * (F.try_divide(F.col("close").cast("double"), F.col(level).cast("double")) - 1) for level in LEVELS]
    distances = [F.coalesce(percent / day, F.lit(0.0)) for percent in [*percents, F.col("pctchange").cast("double")]]
    return [*[F.greatest(F.least(x, F.lit(20.0)), F.lit(-20.0)) for x in distances], F.ln(day)]


def mover_picks(ind: DataFrame, mkt: Market) -> DataFrame:
    """``symbol, date1, known_on, rose, traits`` of a market's 15-session movers of all sessions.

    ``rose`` is NULL while the later bar or either close is missing; ``known_on`` is that bar's session.
    """
    later, day = (F.lead(c, BARS_AHEAD).over(by_symbol()) for c in ("close", "date1"))
    rows = ind.select("*", (later > F.col("close")).alias("rose"), day.alias("known_on"))
    return rows.filter(F.col("liquid") & S.mover_15(mkt.is_us)).select("symbol", "date1", "known_on", "rose", F.array(*traits()).alias("traits"))


def _sums(picks: DataFrame, size: int) -> list[tuple[str, np.ndarray]]:
    """For each month in which outcomes became known, the sums of products of 1, the traits and the outcome."""
    values = [F.lit(1.0), *[F.col("traits")[i] for i in range(size)], F.col("rose").cast("double")]
    pairs = [(i, j) for i in range(size + 2) for j in range(i, size + 2)]
    known = picks.filter("rose is not null").groupBy(F.trunc("known_on", "month").alias("month"))
    months = []
    for month, *sums in known.agg(*[F.sum(values[i] * values[j]) for i, j in pairs]).orderBy("month").collect():
        table = np.zeros((size + 2, size + 2))
        for (i, j), total in zip(pairs, sums):
            table[i, j] = table[j, i] = total
        months.append((month, table))
    return months


def fit(table: np.ndarray, prior: float = PRIOR_PICKS) -> list[float]:
    """Ridge regression of the outcome on the traits from their sums of products: the constant, then a weight for each trait."""
    count = table[0, 0]
    means = table[0, 1:] / count
    spread = table[1:, 1:] / count - np.outer(means, means)
    scale = np.sqrt(np.maximum(spread.diagonal()[:-1], 1e-12))
    shared = spread[:-1, :-1] / np.outer(scale, scale) + np.eye(len(scale)) * prior / count
    weights = np.linalg.solve(shared, spread[:-1, -1] / scale) / scale
    return [float(means[-1] - weights @ means[:-1]), *map(float, weights)]


def with_chances(picks: DataFrame) -> DataFrame:
    """``picks`` with ``chance``, from the outcomes that were known before the pick's month began; 0.5 if there were none.

    Sums by month are all that leaves the tasks. Each month's weights come from the sums of the months before it.
    """
    size = len(traits())
    months = _sums(picks, size)
    tables = accumulate(table for _, table in months)
    # weights hold from the month after the outcomes until the next ones
    ends = [month for month, _ in months[1:]] + [None]
    fitted = [(month, end, fit(table)) for (month, _), end, table in zip(months, ends, tables)]
    models = picks.sparkSession.createDataFrame(fitted, "after date, until date, weights array<double>")
    month = F.trunc("date1", "month")
    holds = (month > F.col("after")) & (F.col("until").isNull() | (month <= F.col("until")))
    chance = reduce(add, [F.col("weights")[i + 1] * F.col("traits")[i] for i in range(size)], F.col("weights")[0])
    # least and greatest pass over NULL, so months without weights are told apart first
    chance = F.when(F.col("weights").isNull(), 0.5).otherwise(F.greatest(F.least(chance, F.lit(MOST)), F.lit(LEAST)))
    return picks.join(F.broadcast(models), holds, "left").select(*picks.columns, chance.alias("chance"))


def mover_forecast(spark: SparkSession, root: str, start: str = "2023-09-01") -> DataFrame:
    """The 15-session movers of all markets from ``start`` on, each with its chance to be higher 20 bars later."""
    shared_dir(spark)
    picks = [mover_picks(market_indicators(spark, root, mkt), mkt).select(F.lit(name).alias("market"), "*") for name, mkt in MARKETS.items()]
    picks = with_chances(union_all(picks).checkpoint())
    return picks.filter(F.col("date1") >= F.lit(as_date(start, None))).select("market", "symbol", "date1", "chance", "rose")
