"""Outstanding shares: a text table parsed into numbers explicitly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.sources.schemas import OUTSTANDING_SHARES

# A decimal number with optional sign, fraction and exponent, e.g. -12, 3.0, .5, 1.5E+08.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_number(text: Column) -> Column:
    """The trimmed text as a double, NULL unless it is a plain decimal number."""
    t = strip_space(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def parse_exact(text: Column) -> Column:
    """The trimmed text as an exact decimal, for threshold tests (NULL if out of range)."""
    t = strip_space(text)
    return F.when(t.rlike(NUMBER), t.try_cast("decimal(38,10)"))


def read_outstanding(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the share-count table with its declared all-text schema."""
    reader = spark.read.schema(OUTSTANDING_SHARES)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def load_outstanding(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``symbol, outstanding_text, outstanding`` (double) and ``outstanding_exact`` (decimal)."""
    raw = read_outstanding(spark, path, fmt)
    return raw.select(
        "symbol",
        F.col("outstanding").alias("outstanding_text"),
        parse_number(F.col("outstanding")).alias("outstanding"),
        parse_exact(F.col("outstanding")).alias("outstanding_exact"),
    )


def outstanding_shares_load(spark: SparkSession, root: str) -> DataFrame:
    """Every share row with its raw text and parsed count (NULL where not a number)."""
    from barscope.sources.bars import table_path

    return load_outstanding(spark, table_path(root, "outstanding_shares")).select(
        "symbol", "outstanding_text", "outstanding"
    )
