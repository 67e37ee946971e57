"""Connected components of a link table by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each turn, every place moves to the first of itself and its neighbours, and the links
    shrink to those between different places. At first that is the smallest, which puts
    a group around its smallest node together at once; later it is the first in an order
    drawn anew by hash, which about halves a chain whatever the order of its nodes. So
    the turns grow with the logarithm of the nodes at most. Nothing is collected.
    """
    links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    places = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    places, turn = saved(places.withColumn("component", F.col("node"))), 0
    while not links.isEmpty():
        rank = lambda c: F.xxhash64(F.lit(turn), c) if turn else F.lit(0)
        drawn = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        moves = saved(both.groupBy("a").agg(F.min(F.least(drawn("a"), drawn("b")))["node"].alias("new")).withColumnRenamed("a", "old"))
        left, right = moves.toDF("a", "x"), moves.toDF("b", "y")
        moved = links.join(left, "a").join(right, "b").where("x <> y")
        links = saved(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        places = places.join(moves, places.component == moves.old, "left").select("node", F.coalesce("new", "component").alias("component"))
        places, turn = saved(places), turn + 1
    first = places.groupBy("component").agg(F.min("node").alias("first"))
    return places.join(first, "component").select("node", F.col("first").alias("component"))
