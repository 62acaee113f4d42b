"""Connected components of a graph held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmiss.sources.workspace import written


def _toward_smallest(links: DataFrame, *, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them and itself.

    ``larger`` picks the neighbours above the node, otherwise the node and its
    neighbours below it. Both keep the components and bring nodes closer to
    their smallest member.
    """
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    near = both.join(smallest, "node")
    if larger:
        tied = near.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        tied = near.select(F.col("other").alias("a"), F.col("least").alias("b")).union(smallest.select("node", "least"))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; a component is named by its smallest node.

    ``links`` has two columns of comparable ids. Links of a node to itself are
    ignored. Each pass halves the distances at least, so the number of passes
    grows with the logarithm of the longest chain. Links are stored after each
    pass, and no pass gathers a component in one place.
    """
    links = written(links.toDF("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = written(_toward_smallest(_toward_smallest(links, larger=True), larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
