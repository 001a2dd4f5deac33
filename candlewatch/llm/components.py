"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import keep


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node on its smallest neighbour: those above
    the node (``larger``), or the node and those below it."""
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.min("b").alias("low"))
    low = low.select("a", F.least("a", "low").alias("low"))
    hung = near.join(low, "a")
    if larger:
        out = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Components of the undirected links ``a, b`` (integers).

    Returns ``node, component`` for every node of a link, where the component
    is its smallest node. Each round hangs neighbours on smaller nodes until
    only stars are left, which takes about log(n) rounds; a node with very
    many links is one row per link and round, never one group in memory.
    Repeated links, loops and an empty table are fine.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    for _ in range(most_rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen or not state[0]:
            break
        seen = state
        links = keep(_stars(_stars(links, True), False), "links")
    else:
        raise RuntimeError(f"links did not settle within {most_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
