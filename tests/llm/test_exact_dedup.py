"""Exact copies against a plain grouping, also where different texts share a digest."""

import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deluge.llm import exact_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 5])
def test_copies_equal_a_plain_grouping(spark, documents, texts, digest):
    more = [(1000 + k, t) for k, t in enumerate(["Same TEXT"] * 200 + ["same text", "ÉTÉ", "été", "", "x" * 300_000, "X" * 300_000])]
    rows = list(enumerate(texts)) + more
    found = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), digest=digest).collect()
    groups = defaultdict(list)
    for k, t in rows:
        groups[(t or "").translate(LOWER)].append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert len(found) == len(rows) and {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want


def test_one_row_for_each_text_stays(spark):
    rows = [(1, "A", 0), (1, "a", 1), (2, "b", 2), (None, "B", 3), (None, "c", 4), (None, "C", 5), (3, None, 6), (4, "", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    kept = exact_dedup.without_copies(table)
    assert kept.columns == table.columns
    assert sorted(((r.text or "").lower(), r.doc_id) for r in kept.collect()) == [("", 4), ("a", 1), ("b", 2), ("c", None)]


def test_no_documents(nothing):
    assert exact_dedup.exact_copies(nothing).count() == exact_dedup.without_copies(nothing).count() == 0
