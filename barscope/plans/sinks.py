"""Writers of watch-lists and reports.

Lists are short (one snapshot date), so each is written by one task into one
folder, one label per line, replacing the previous run.  ``coalesce(1)``
is only applied after the distinct step's shuffle, so the indicator pass
above it keeps its full parallelism.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Spark's CSV writer trims values unless told not to.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder in whatever file system ``path`` names; one that exists stays as it is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def write_list(labels: DataFrame, path: str) -> None:
    """One text folder, one label per line, overwrite."""
    labels.select("label").coalesce(1).write.mode("overwrite").text(path)


def read_list(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.text(path).select(F.lit(name).alias("list"), F.col("value").alias("label"))


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Headerless two-column CSV (``symbol, label``), overwrite."""
    pairs.select("symbol", "label").coalesce(1).write.mode("overwrite").options(**KEEP_BLANKS).csv(path)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("label", T.StringType())])
    return spark.read.schema(schema).options(**KEEP_BLANKS).csv(path)


def write_report(report: DataFrame, path: str) -> None:
    """Small report as one header CSV file, overwrite."""
    report.coalesce(1).write.mode("overwrite").option("header", True).options(**KEEP_BLANKS).csv(path)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
