"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.operators.common import spread_join
from thermograde.session import write_once


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    ``links`` run from a larger ``a`` to a smaller ``b``. With ``both_ways``,
    each node sees all its neighbours and moves the larger ones, otherwise it
    sees the smaller ones and moves these and itself. A node may have a large
    share of all links.
    """
    seen = links.union(links.select(F.col("b"), F.col("a"))) if both_ways else links
    seen = seen.toDF("node", "other")
    lowest = seen.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    if both_ways:
        moved = spread_join(seen.where("other > node"), lowest, ["node"], by="other").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = spread_join(seen, lowest, ["node"], by="other").select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            lowest.select("node", "low")
        )
    return moved.where("a != b").distinct()


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node that has a link.

    ``links`` has the columns ``a`` and ``b``. Alternating star contractions:
    the links shrink to stars around the smallest nodes within a number of
    rounds that grows with the logarithm of the longest path. Every round is
    written to the shared work folder.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = write_once(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "component")
    for _ in range(max_rounds):
        # Done when every node has one link, to a node that has none of its own.
        nodes = links.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("n"))
        if nodes.where("n > 1").isEmpty() and links.join(nodes, "b", "left_semi").isEmpty():
            break
        links = write_once(_to_smallest(write_once(_to_smallest(links, True), "component"), False), "component")
    else:
        raise RuntimeError("the components did not settle")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
