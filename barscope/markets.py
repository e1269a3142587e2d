"""Per-exchange settings: raw table, label prefix, liquidity rule and defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default session dates of the daily runs.
US_AS_OF = dt.date(2024, 8, 9)
INDIA_AS_OF = dt.date(2024, 6, 14)
INDIA_PREV = dt.date(2024, 6, 13)

# Liquidity floors of the snapshot: US dollar volume (10-session average
# volume times close), India 20-session average turnover in lakhs.
US_MIN_DOLLAR_VOLUME = 2_000_000
INDIA_MIN_LACS = 10


@dataclass(frozen=True)
class Market:
    """One exchange.

    ``region`` is ``"us"`` (text ``date`` column, ``preclose`` and
    ``stockpctchange``) or ``"india"`` (``date1`` date column, ``isin`` and
    turnover ``in_lacs``).
    """

    name: str
    region: str
    table: str
    prefix: str

    @property
    def is_us(self) -> bool:
        return self.region == "us"

    @property
    def default_as_of(self) -> dt.date:
        return US_AS_OF if self.is_us else INDIA_AS_OF


# Label prefixes of the watch-list lines, per exchange.
MARKETS: dict[str, Market] = {
    "nyse": Market("nyse", "us", "nyse_bars", "nyse:"),
    "nasdaq": Market("nasdaq", "us", "nasdaq_bars", "NASDAQ:"),
    "bse": Market("bse", "india", "bse_bars", "BSE:"),
    "nse": Market("nse", "india", "nse_bars", "NSE:"),
}


def market(name: str | Market) -> Market:
    """Look up a market by name (``nyse``, ``nasdaq``, ``bse``, ``nse``)."""
    if isinstance(name, Market):
        return name
    try:
        return MARKETS[name.lower()]
    except KeyError:
        raise ValueError(f"unknown market {name!r}; expected one of {sorted(MARKETS)}") from None


def as_date(value: str | dt.date | None, default: dt.date) -> dt.date:
    """Validate a session date given as ``datetime.date`` or ISO text."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
