"""Where jobs keep intermediate and output tables.

Everything a job writes for itself (checkpoints, state tables, default output
roots) goes under the folder the cluster names in ``spark.checkpoint.dir``,
which is shared by all executors.  It is read from the session, never
invented: a machine-local temporary folder would not survive the loss of an
executor.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.barscope.output.root"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default output root: ``spark.barscope.output.root`` or ``<checkpoint dir>/barscope``."""
    root = spark.conf.get(OUTPUT_CONF, None)
    return (root or f"{shared_dir(spark)}/barscope").rstrip("/")


def input_tag(path: str) -> str:
    """Short stable name of an input folder, for output paths of runs over it."""
    base = re.sub(r"[^A-Za-z0-9._-]", "_", path.rstrip("/").rsplit("/", 1)[-1]) or "input"
    return f"{base}-{hashlib.sha1(path.encode()).hexdigest()[:8]}"


def job_output(spark: SparkSession, job: str, input_root: str) -> str:
    """Stable output folder of ``job`` run over ``input_root``."""
    return f"{output_root(spark)}/{job}/{input_tag(input_root)}"
