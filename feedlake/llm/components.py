"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, root: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node points its larger neighbours, then its
    smaller ones, at the smallest neighbour it has.  Each step's links are written under
    ``root`` (shared storage), so a lost executor never replays earlier rounds, and a node with very many
    links is never gathered in one place.
    """
    spark = links.sparkSession
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{root}/0")
    turn, before = 0, None
    while True:
        now = spark.read.schema("a long, b long").parquet(f"{root}/{turn}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if turn % 2 == 0 and state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
        before = state if turn % 2 == 0 else before
        pairs = now.union(now.select("b", "a")) if turn % 2 == 0 else now
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        moved = pairs.join(lowest, F.col("a") == F.col("of"))
        if turn % 2 == 0:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(now.groupBy("a").agg(F.min("b")))
        turn += 1
        moved.where("a <> b").distinct().write.parquet(f"{root}/{turn}")
