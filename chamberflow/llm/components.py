"""Connected components of a graph that is held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.session import materialize


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Each node ``a`` with the least of itself and its neighbours ``b``, as ``low``."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least node reachable, of all nodes with a link.

    ``links`` has columns ``a`` and ``b``. Larger neighbours of a node are linked to its
    least neighbour instead, then smaller ones, until every component is a star. The number
    of links never grows, and a node with many of them is no group that must fit in a task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_least_neighbour(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.distinct(), "links")
        low = _least_neighbour(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        links = materialize(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
