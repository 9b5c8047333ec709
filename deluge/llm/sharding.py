"""Contiguous shards of nearly equal size from global prefix sums.

Rows are ordered by id over range partitions.  Sums within each partition,
shifted by the totals of the partitions before it, give every row its
place in the whole corpus; cutting there at equal targets yields shards of
nearly equal bytes.  Only one total per partition is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deluge.llm.corpus import written

SHARDS = 40
ROW_BYTES = 16  # what a row takes beside its text


def shard(documents: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` consecutive ranges of ids.

    Returns the id, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (the place within the shard, from
    0 without gaps).  A row belongs to the shard its middle byte falls into,
    so a shard misses its target by less than a row at either end.  A null
    text has no bytes; null ids come first; rows of equal id are ordered by
    checksum; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = written(documents.select(id_column, (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                     F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    ranged = written(sized.repartitionByRange(id_column).withColumn("part", F.spark_partition_id()), "sizes")
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(before_part), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before_part), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy(id_column, "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("through") - F.expr("size div 2") - 1
    placed = written(
        ranged.withColumns({"through": F.sum("size").over(inside), "nth": F.count("*").over(inside)})
        .join(F.broadcast(totals), "part")  # a row per partition
        .select(id_column, "size", "text_crc32", (F.col("rows_before") + F.col("nth") - 1).alias("place"),
                F.floor(middle.cast("decimal(38,0)") * shards / F.col("total")).cast("int").alias("shard")), "places")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(  # a row per shard
        id_column, "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
