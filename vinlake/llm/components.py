"""Connected components of a graph of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.work import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the
    links (``a``, ``b``).

    Alternately every node's larger neighbours, then its smaller ones, are tied
    to its smallest neighbour.  The number of links never grows, and the number
    of steps follows the logarithm of the graph's size.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = tie(both, "n > a")
        edges = stored(tie(edges, "n < a", keep_self=True), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def tie(edges: DataFrame, which: str, keep_self: bool = False) -> DataFrame:
    """Link the neighbours ``n`` of each node ``a`` that satisfy ``which`` (and
    the node itself) to the smallest of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.withColumnRenamed("b", "n").join(least, "a").where(which).select(F.col("n").alias("a"), F.col("least").alias("b"))
    if keep_self:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()
