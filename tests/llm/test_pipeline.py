"""Stages of the corpus pipeline on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_labels_keep_their_texts(spark, documents, texts):
    want = {k for k, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    for labelled in (documents, documents.withColumn("lang", F.lit(None).cast("string"))):
        assert {r.doc_id for r in corpus_pipeline.identify_language(spark, labelled, "").collect()} == want
