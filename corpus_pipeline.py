"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents, root): it gets what the stage
before it kept and returns a DataFrame.  All but the last return documents
with their columns; every stage's result is written and read again before
the next one starts, so that a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.llm import decontamination, language_id, line_dedup, packing, simhash
from deluge.llm.corpus import read_table, small_side, written

LEAST_ITEM_WORDS = 5  # a benchmark item with fewer words removes no document


def _without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id is not listed."""
    return documents.join(small_side(written(gone.select("doc_id").distinct(), "removed-documents")), "doc_id", "left_anti").select(documents.columns)


def identify_language(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents without a letter go, as they have no language.

    No answer of the network rejects a document: it names a language for
    every text with a letter.  Without labels to learn from there is no
    network, and the letters alone decide.
    """
    network = language_id.train(documents)
    if network is None:
        return documents.where(F.coalesce(language_id.has_letter("text"), F.lit(False)))
    found = language_id.identify(documents, network)
    return _without(documents, found.where(F.col("lang_pred") == language_id.UNDETERMINED))


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Lines that an earlier line repeats or nearly repeats are taken out of the texts; no document goes."""
    return line_dedup.remove_repeated_lines(documents).select(documents.columns)


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    groups = simhash.near_duplicates(documents)
    return _without(documents, groups.where(F.col("doc_id") != F.col("component_id")))


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, or a long part of one, go; items of very few words are ordinary wording and remove none."""
    found = decontamination.contaminated(documents, read_table(spark, root, "benchmark"))
    return _without(documents, found.where(F.col("item_words") >= LEAST_ITEM_WORDS))


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The pieces of all remaining documents in training sequences."""
    return packing.pack(documents)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents under ``root``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, root), name.replace(" ", "-"))
    return documents
