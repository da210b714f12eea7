"""Connected components of a large edge list, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.llm.storage import stored


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and itself:
    the larger ones, or (``small``) the smaller ones and the node itself."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) if small else _neighbours(edges)
    lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    ends = pairs if small else pairs.where("b > a")
    moved = ends.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if small:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), root being the
    smallest node that its links reach.

    Large and small stars alternate until nothing changes; each round is
    stored, so a lost executor repeats one round at most."""
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while (now := mark(current)) != before:
        before = now
        if not now[0]:
            break
        current = stored(_star(_star(current, small=False), small=True), "links")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
