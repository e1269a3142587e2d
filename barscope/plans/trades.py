"""Trades that follow the daily watch-lists: bought after a pick, held while the trend lasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barscope.markets import MARKETS
from barscope.operators.indicators import by_symbol
from barscope.plans.bars import market_indicators
from barscope.plans.outcomes import followed_screens
from barscope.plans.sinks import union_all

#: A trade is held until a close falls below the mean close of so many bars.
TREND_BARS = 20


def possible_trades(ind: DataFrame, screens: dict[str, Column]) -> DataFrame:
    """``screen, symbol, trade`` for every pick, as if no other trade were open.

    What follows a bar is read off a window that runs backwards in time, so that each bar costs the same
    however long the trade lasts. ``trade`` has ``signal_date, buy_date, buy_price, sell_date, sell_price``.
    """
    trend = by_symbol().rowsBetween(1 - TREND_BARS, Window.currentRow)
    # close < sum / count, without rounding a quotient
    below = F.col("close") * F.count("close").over(trend).cast("decimal(2,0)") < F.sum("close").over(trend)
    back = Window.partitionBy("symbol").orderBy(F.desc("date1"))
    onwards, after = (back.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))

    picked = F.array(*[F.when(F.col("liquid") & cond, F.lit(name)) for name, cond in screens.items()])
    rows = ind.select("symbol", "date1", "open", below.alias("below"), F.array_compact(picked).alias("screens"))
    deal = F.when(F.col("open") > 0, F.struct(F.col("date1").alias("date"), F.col("open").alias("price")))
    rows = rows.withColumn("sale", F.last(deal, ignorenulls=True).over(after))
    # the sale may be missing though the trend has ended, so it is wrapped
    rows = rows.withColumn("exit", F.last(F.when(F.col("below"), F.struct("sale")), ignorenulls=True).over(onwards))
    purchase = F.when(F.col("open") > 0, F.struct("date1", "open", "exit.sale"))
    rows = rows.withColumn("purchase", F.last(purchase, ignorenulls=True).over(after))
    trade = F.struct(
        F.col("date1").alias("signal_date"), F.col("purchase.date1").alias("buy_date"), F.col("purchase.open").alias("buy_price"),
        F.col("purchase.sale.date").alias("sell_date"), F.col("purchase.sale.price").alias("sell_price"),
    )
    return rows.filter("purchase is not null").select(F.explode("screens").alias("screen"), "symbol", trade.alias("trade"))


def one_at_a_time(trades: DataFrame) -> DataFrame:
    """The trades that are made if picks are passed over while an earlier trade of the screen and symbol is open."""

    def take(made: Column, trade: Column) -> Column:
        free = (F.size(made) == 0) | (F.try_element_at(made, F.lit(-1))["sell_date"] <= trade["signal_date"])
        return F.when(free, F.concat(made, F.array(trade))).otherwise(made)

    in_order = F.sort_array(F.collect_list("trade")).alias("trades")
    none = F.filter("trades", lambda trade: F.lit(False))
    made = trades.groupBy("screen", "symbol").agg(in_order).select("screen", "symbol", F.aggregate("trades", none, take).alias("made"))
    return made.select("screen", "symbol", F.inline("made"))


def watchlist_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of every followed watch-list, with its return in percent; NULL while it is unsold.

    Each market, screen and symbol is traded apart: bought at the open after a pick, sold at the open after
    the first close below the 20-bar average. A bar without a positive open trades nothing.
    """
    frames = []
    for name, mkt in MARKETS.items():
        made = one_at_a_time(possible_trades(market_indicators(spark, root, mkt), followed_screens(mkt)))
        buy, sell = (F.col(c).cast("double") for c in ("buy_price", "sell_price"))
        frames.append(made.select(
            F.lit(name).alias("market"), "screen", "symbol", "signal_date", "buy_date", buy.alias("buy_price"),
            "sell_date", sell.alias("sell_price"), (100 * (sell / buy - 1)).alias("return_pct"),
        ))
    return union_all(frames)
