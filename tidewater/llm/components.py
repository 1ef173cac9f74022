"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so a component may hold most of
the nodes without meeting in one task.  Each round is written to the shared
checkpoint folder; the number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.llm.common import staged


def _with_least(links: DataFrame) -> DataFrame:
    """Each (u, v) with ``least``: the smallest of u and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``); ``root`` is the component's smallest node.

    Repeated links and links in both directions are fine; an empty table gives
    an empty result.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _with_least(large)
        edges = staged(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .unionByName(small.select("u", F.col("least").alias("v"))).where("u <> v").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
