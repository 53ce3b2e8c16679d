"""Connected components of a large graph, by alternating star contractions.

Each pass links the neighbours of a node to their smallest member, first those
above the node and then those below it, until only stars remain.  Passes are
joins and aggregates over the edges; the driver sees a count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (both.join(lowest, "node").where("other > node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return lowest.select("high", F.col("root").alias("low")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges``, a two-column table of node pairs.

    The component is its smallest node.  Repeated, reversed and self edges do no harm.
    """
    first, second = edges.columns
    links = (edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
             .where("high > low").distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = _link_smaller(_link_larger(links)).checkpoint()
    roots = links.select("low").distinct()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(roots.select("low", "low")))
