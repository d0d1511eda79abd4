"""Connected components of a large set of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import stored


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node with a link: its component's smallest node.

    ``links`` holds pairs ``(a, b)`` of longs. Each round first links the
    larger neighbours of a node to its smallest neighbour, then does the same
    for the smaller ones, until every component is a star around its smallest
    node. The number of links never grows, and only counts reach the driver.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _summary(links)
    while now != before and now[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stored(inner.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, _summary(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select("b", "b").distinct())
