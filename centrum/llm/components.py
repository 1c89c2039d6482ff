"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a`` and ``b``) the smallest node that it
    is linked with, directly or through others: columns ``node`` and ``component``.

    Links are rewired in turns: first every node hands its larger neighbours to its
    smallest one, then its smaller ones.  Each turn is one grouped minimum and one
    join, and the links end as stars around the smallest nodes after a number of turns
    that grows with the logarithm of the nodes.  Lineage is cut by ``checkpoint``,
    which survives lost executors.
    """
    links = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        handed = _with_least(both).filter("b > a").select(F.col("b").alias("a"),
                                                          F.col("low").alias("b"))
        down = handed.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        rewired = _with_least(down.filter("a <> b"))
        links = (rewired.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct().checkpoint())
        # The links as a set: equal sums of hashes mean that a turn changed nothing.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    centres = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionAll(centres)


def _with_least(links: DataFrame) -> DataFrame:
    """Add to every link the smallest of its node ``a`` and all of that node's
    neighbours, as ``low``."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(least, "a").withColumn("low", F.least("a", "low"))
