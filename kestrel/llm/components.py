"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: columns node, component.

    Every round hangs each node's larger neighbours, then its smaller ones, below the smallest
    neighbour. That keeps the components and shrinks their depth quickly, until each component is
    a star around its smallest node. Each round's links are checkpointed. Nodes that occur in no
    link between two different nodes are not listed. Null nodes are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(lowest, "a")
        smaller = hung.where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        edges = checkpointed(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).union(roots)
