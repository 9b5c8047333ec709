"""The corpus operators applied to a folder of tables, each as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.llm import (decontamination, exact_dedup, language_id, line_dedup, ngram_model, packing, quality_classifier, quality_rules, sharding,
                        simhash, training_order)
from deluge.llm.corpus import fold, read_table


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that an earlier line of the corpus repeats or nearly repeats."""
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 40 nearly equal ones, and its slot there."""
    placed = sharding.shard(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a word model; a seventh of the documents, by id, is held out from learning."""
    documents = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = ngram_model.score(documents, ngram_model.train(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    documents = read_table(spark, root, "documents")
    return quality_rules.apply_rules(documents, quality_rules.train(documents, read_table(spark, root, "labels")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"))


def training_order_shards(spark: SparkSession, root: str) -> DataFrame:
    """All token sequences of the corpus, written to binary shards in training order."""
    return training_order.write_order(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels, by document id, is held out from learning."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    return quality_classifier.classify(documents, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a quarter of the documents, by id, is held out from learning."""
    documents = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    network = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and the copy that stays."""
    found = exact_dedup.exact_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
