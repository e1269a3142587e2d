"""Declared schemas of the raw inputs; nothing is inferred at read time."""

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 18)

US_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", PRICE),
        T.StructField("preclose", PRICE),
        T.StructField("stockpctchange", PRICE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

INDIA_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("date1", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", PRICE),
        T.StructField("in_lacs", PRICE),
        T.StructField("pctchange", PRICE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Share counts arrive as text and are parsed explicitly.
OUTSTANDING_SHARES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("outstanding", T.StringType()),
    ]
)

# Value columns of a clean bar, in output order (key columns excluded).
US_VALUES = ["open", "high", "low", "close", "volume", "preclose", "pctchange"]
INDIA_VALUES = ["isin", "open", "high", "low", "close", "volume", "in_lacs", "pctchange"]


def raw_schema(is_us: bool) -> T.StructType:
    return US_BARS if is_us else INDIA_BARS


def value_columns(is_us: bool) -> list[str]:
    return US_VALUES if is_us else INDIA_VALUES
