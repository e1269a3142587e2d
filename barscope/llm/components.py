"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.tables import stored


def _pointed_at_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest id among u and its partners, as ``m``.

    The minima are stored: the planner then knows whether they are small enough to broadcast, and
    if not, it can split the links of a hot id. It can't when one side of a join aggregates the other.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(stored(least, "least-partners"), "u")


def components(links: DataFrame) -> DataFrame:
    """Every id of ``links`` (two columns of ids) with its component's smallest id.

    Returns (node, component). Each round points the larger neighbours of every node, then
    the node and its smaller neighbours, at the smallest id seen there; the number of rounds
    grows with the logarithm of the longest path. No component is ever gathered in one task:
    minima are combined before the shuffle, and the joins with them can be split at hot ids. Links
    with a null end are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _pointed_at_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "larger-partners")
        ends = F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        small = _pointed_at_least(large).select(ends.alias("e")).select("e.*").where("u > v").distinct()
        links = stored(small, "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
