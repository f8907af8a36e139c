"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import saved


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges(a, b)`` with the smallest node it is connected to.

    Returns ``(node, root)``, one row per node.  Nodes are numbers or texts;
    rows with a null end are ignored, and repeated rows and self-loops do no harm.

    Every round hangs the neighbours of each node under the smallest one
    (alternating over larger and smaller neighbours), which keeps the number of
    edges below that of the start and ends after a number of rounds that grows
    with the logarithm of the longest path.  Minimums are combined before each
    shuffle, and looked up in a table of their own, so that Spark can split the
    neighbours of a node that has very many.
    """
    edges = edges.where("a is not null and b is not null")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    before = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        hung = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = saved(hung.distinct(), "hung")
        low = saved(hung.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.where("a <> b").union(low.select("a", "low")).distinct(), "links")
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("root"))
