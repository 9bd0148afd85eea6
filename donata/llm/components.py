"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donata.llm.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Every link with the lowest node among ``a`` and the nodes linked to it."""
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node that it reaches, for every linked node that isn't a root itself.

    ``links`` has two columns of the same ordered type. Each round moves the links
    of every node to its lowest neighbour, first towards higher nodes and then
    towards lower ones, until all components are stars; the rounds grow with the
    logarithm of a component's size. Minima are taken before the shuffle, and no
    node's links are gathered in one task, so a node may hold a large share of them.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links, before = stored(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        up = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = _lowest_neighbour(up.where("a != b").distinct())
        down = down.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("x"))
        links = stored(down.select("x.a", "x.b").where("a != b").distinct(), "components")
