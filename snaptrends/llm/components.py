"""Connected components of a graph that is never gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``edges (a, b)`` reaches, itself apart.

    Every round hangs the larger neighbours of each node on its smallest neighbour, then the
    smaller ones; rounds end, after about log(n) of them, when every node hangs on one root.  Minima combine
    before the shuffle, and joins with a node of very many neighbours can be split.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    links = stored(links, "links")
    while True:
        ends = links.select("u", F.lit(1).alias("up")).union(links.select("v", F.lit(1 << 32)))
        # A node with two links up, or with links both up and down, isn't settled.
        moving = ends.groupBy("u").agg(F.sum("up").alias("n")).filter(f"n > 1 and n % {1 << 32} > 0")
        if moving.isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.join(lowest, "u").filter("v > u")
                  .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(smaller.union(lowest).distinct(), "links")
