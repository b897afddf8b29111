"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import stored


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """Adds ``low``: the smallest node among ``a`` and all that ``a`` links to.

    Both tables grow with the links, so neither is broadcast.
    """
    low = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "link-minimum")
    return links.join(low.hint("merge"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of ``links(a, b)``, two columns of integers.

    ``component_id`` is the smallest node reachable. Each pass hangs the
    larger neighbours of a node under its smallest one, then all others, until
    every node hangs directly under the smallest of its component. The number
    of passes grows with the logarithm of the longest chain. Every pass is
    written to the shared folder; nothing is gathered on the driver but a sum.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_neighbour_minimum(both).where("b > a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        small = _neighbour_minimum(large)
        links = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(small.select("a", F.col("low").alias("b")))
                       .where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
            .unionByName(roots.withColumn("component_id", F.col("node"))))
