"""barscope: a Spark-native equity screener.

Loads daily price bars of four exchanges (NYSE, NASDAQ, BSE, NSE), turns raw
bar loads into one clean bar per symbol and session, computes trailing
indicators per symbol in one windowed pass, takes a liquid snapshot for a
session date and applies parameterised screens.  Watch-lists, breadth counts
and indicator tables are written as ordinary Spark outputs.
"""

from barscope.markets import MARKETS, Market, market

__all__ = ["MARKETS", "Market", "market"]
