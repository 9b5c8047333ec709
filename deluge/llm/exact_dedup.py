"""Exact copies of texts, found without gathering any group of copies in one task.

Texts count as equal when they differ at most in the case of the letters A to
Z.  Copies are combined in three steps, and each compares whole texts, as the
text itself is part of the grouping key:

1. every task combines the copies among its own rows;
2. what is left is shuffled by digest.  The texts that make up a large share of
   all rows get a salt as well, so that many tasks take part in merging each;
3. the salts' winners of those few texts are combined.

Only the winners' ids and counts travel on to the documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import written

SALTS = 64
LARGE_SHARE = 1000  # a text is merged by salts if it makes up more than this part of all rows: fewer than 1000 texts can


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _groups(rows: DataFrame, least_large: int) -> DataFrame:
    """One row for each distinct text: digest, keep_id, group_size."""
    large = (rows.groupBy("digest").count().where(F.col("count") > least_large)
             .select("digest", F.lit(True).alias("large")))
    salted = rows.join(F.broadcast(large), "digest", "left").withColumn(
        "salt", F.when(F.col("large"), F.spark_partition_id() % SALTS))
    merged = (salted.groupBy("digest", "salt", "text").agg(F.max("id").alias("id"), F.count("*").alias("rows"))
              # a text without salts is complete: it travels on under a number of its own instead of its characters
              .select("digest", F.when(F.col("salt").isNotNull(), F.col("text")).alias("text"),
                      F.when(F.col("salt").isNull(), F.monotonically_increasing_id()).alias("complete"), "id", "rows"))
    return merged.groupBy("digest", "text", "complete").agg(
        F.max("id").alias("keep_id"), F.sum("rows").alias("group_size")).select("digest", "keep_id", "group_size")


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every document the copy that stays: the one with the largest id among equal texts.

    Returns a row per input row with the id, ``keep_id``, ``group_size`` (rows
    with this text), ``kept`` and ``digest`` (of the normalised text).  Texts
    that share a digest by chance are told apart.  A null text is an empty
    one; null ids are less than all others; rows that repeat both id and text
    get the same answer; an empty table gives an empty result.
    """
    text = normalised(F.col(text_column))
    rows = written(documents.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text"))),
                   "normalised")
    least_large = rows.count() // LARGE_SHARE
    groups = written(_groups(rows, least_large), "groups")
    mixed = written(groups.groupBy("digest").count().where("count > 1").select("digest"), "mixed")
    places = rows.select("id", "digest")
    if not mixed.isEmpty():  # different texts with one digest: their documents find their group by the text
        groups, places = groups.join(mixed, "digest", "left_anti"), places.join(mixed, "digest", "left_anti")
    large = F.broadcast(groups.where(F.col("group_size") > least_large))  # fewer than LARGE_SHARE rows
    found = places.join(large, "digest").unionByName(
        places.join(large, "digest", "left_anti").join(groups.where(F.col("group_size") <= least_large), "digest"))
    if not mixed.isEmpty():
        texts = rows.join(mixed, "digest", "left_semi")
        groups = texts.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.unionByName(texts.join(groups, "text").drop("text"))
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "digest")


def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns, with one row for each distinct text: the one with the largest id."""
    kept = (exact_copies(documents, id_column, text_column).where("kept")
            .select(F.col(id_column).alias("kept_id"), F.col("digest").alias("kept_digest")))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                            sha256(normalised(F.col(text_column))).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["digest"]).select("row.*")
