"""Connected groups of a graph that is held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmiss.sources.workspace import written


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, leader)`` for every node with a link: the smallest node that it can reach.

    In each pass every node takes the smallest leader among its neighbours, and
    then the leader of that leader, so a chain of n nodes takes far fewer than
    n passes. Only leaders move between passes; a node with very many
    neighbours is summed up in parts before the shuffle.
    """
    both = written(links.toDF("a", "b").where("a <> b").union(links.toDF("b", "a").where("a <> b").select("a", "b")).distinct(), "graph")
    leaders = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("leader")), "leaders")
    while True:
        offers = both.join(leaders, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "leader")
        least = leaders.union(offers).groupBy("node").agg(F.min("leader").alias("leader"))
        of_leader = least.toDF("leader", "further")
        moved = written(
            least.join(of_leader, "leader", "left").select("node", F.least("leader", "further").alias("leader")), "leaders"
        )
        if moved.exceptAll(leaders).isEmpty():
            return moved
        leaders = moved
