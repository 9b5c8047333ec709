"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import written


def _towards_least(pairs: DataFrame, own: bool) -> DataFrame:
    """Link the partners ``b`` of each ``a`` to the least node among them and ``a`` itself; with ``own`` also ``a``."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if own:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least reachable node of every linked node.

    ``links`` has two long columns ``a`` and ``b``, in any order, repeats
    allowed; null ends and self-links are ignored.  Returns ``node`` and
    ``root``; a root is not listed itself.  Larger and smaller partners are
    moved to the least one in turn until nothing changes, which takes a
    number of rounds logarithmic in the length of the longest path.  A node
    with very many links is only ever grouped by a minimum and joined, so
    its links spread over tasks.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        edges = written(_towards_least(written(large, "links"), own=True), "links")
