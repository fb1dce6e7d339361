"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has the long columns a and b.  Returns node and root, one row per
    node that has a link to another.  Every round moves links to smaller
    neighbours, first those of larger nodes and then those of smaller ones,
    until each component is a star around its smallest node; the number of
    rounds grows with the logarithm of a component's size, and no step gathers
    a node's neighbours in one place.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges, before = cut_lineage(links.where("a <> b").select(high, low).distinct()), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        outward = both.join(least, "node").where("other > node").select("other", "m").distinct()
        outward = outward.toDF("high", "low")
        least = outward.groupBy("high").agg(F.min("low").alias("m"))
        moved = outward.join(least, "high").where("low <> m").select("low", "m")
        edges = cut_lineage(moved.union(least).distinct().toDF("high", "low"))
    return edges.toDF("node", "root").union(edges.select("low", "low").distinct())
