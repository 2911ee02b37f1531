"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    In each round every node joins the neighbour that comes first in a
    random order, and links between joined nodes vanish; what is left
    shrinks by a constant factor, whatever the shape of the graph.
    """
    links = stored(links.where("a != b"), "links")
    members = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        joined = stored(first.select(F.col("a").alias("label"), F.least("first", place("a"))["node"].alias("to")), "joined-nodes")
        members = stored(members.join(joined, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        for side in ("a", "b"):
            links = links.join(joined.withColumnRenamed("label", side), side).drop(side).withColumnRenamed("to", side)
        links = stored(links.where("a != b").distinct().select("a", "b"), "links")
    smallest = members.groupBy("label").agg(F.min("node").alias("component"))
    return members.join(smallest, "label").select("node", "component")
