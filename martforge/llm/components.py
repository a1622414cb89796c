"""Connected components of a graph given as links, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import kept


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link a node's neighbours to the smallest node among them and itself.

    With ``larger_only`` the larger neighbours move there, otherwise the node and its smaller ones.
    """
    if larger_only:
        sides = _both_ways(links)
        hub = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.join(hub, "a").where("b > a").select(F.col("m").alias("a"), "b")
    else:
        hub = links.groupBy("b").agg(F.min("a").alias("m"))
        moved = links.join(hub, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that has a link.

    ``links`` has columns ``a`` < ``b``. Both steps keep the components as they are and shorten the paths
    to the smallest node; when nothing changes any more, every node is linked to it directly. Each round
    is written to the checkpoint folder, so a lost executor repeats one round at most.
    """
    state = None
    while True:
        links = kept(_towards_smallest(_towards_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select("a", "a").distinct()
    )
