"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Columns (id, component) for every id in ``links`` (a, b); a component's name is its least id.

    Each round first hangs the larger neighbours of a node on its least
    neighbour, then the smaller ones, which shortens long chains to stars in a
    number of rounds that grows with the logarithm of their length. Links of a
    node that holds most of them are summed up before they are shuffled. Every
    round is written to the session's checkpoint folder.
    """
    edges = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
