"""Scoring operators: exact counts, probabilities that add up, and accuracy on rows kept apart."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deluge.llm import language_id, ngram_model, quality_classifier, quality_rules
from deluge.llm.textscan import chunks


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_model_counts_and_beats_single_words(documents, texts):
    model = ngram_model.train(documents.where("doc_id % 3 > 0"))
    rows = {r.doc_id: r for r in ngram_model.score(documents, model).collect()}
    count = Counter(w for d, t in enumerate(texts) if d % 3 for w in [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None])
    n, v = sum(count.values()), len(count)
    for d, t in enumerate(texts):
        tokens = [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
        assert (rows[d].n_tokens, rows[d].n_known, rows[d].train_tokens) == (len(tokens), sum(w in count for w in tokens), n)
        assert rows[d].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens))
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


@pytest.mark.parametrize("order", [2, 3, 4])
def test_word_probabilities_add_up_to_one(spark, order):
    made_up = ["a b a b c", "a c", "b b a d", "d a b c e", "e", None, "f g a b"]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in made_up], "text string"), order=order)

    def last(text):
        return model.probabilities(next(chunks(pa.array([text]))))[1]
    known = sorted({w for t in made_up for w in words(t)})
    for before in ("", *known, "unseen", "a b", "b a", "d a b", "unseen a b", "a unseen", "b a b", "c c c"):
        at = len(words(before))
        assert last(before)[at] + sum(last(f"{before} {y}")[at] for y in (*known, "unseen")) == pytest.approx(1)


def test_word_model_uses_more_than_one_word_before(spark):
    made_up = spark.createDataFrame([("we see red cars",), ("they see blue cars",)] * 5, "text string")
    scores = {}
    for order in (2, ngram_model.ORDER):
        model = ngram_model.train(made_up, order=order)
        scores[order] = model.score(next(chunks(pa.array(["we see red cars", "we see blue cars"]))))["score"]
    assert scores[2][0] == pytest.approx(scores[2][1])
    assert scores[ngram_model.ORDER][0] > scores[ngram_model.ORDER][1] + 0.3


def made_up_labels(spark):
    """Ordinary wording is good; symbols behind every word are bad."""
    r = np.random.default_rng(2)
    rows = []
    for k in range(300):
        text = ["".join(r.choice(list("abcdefgh"), 5)) for _ in range(40)]
        rows.append((k, " ".join(text if k % 2 else [w + "$%#" for w in text]), k % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_models_on_rows_kept_apart(spark):
    rows = made_up_labels(spark)
    learn = rows.where("doc_id % 5 > 0").select("doc_id", "quality")
    verdict = {r.doc_id: r.kept for r in quality_rules.apply_rules(rows, quality_rules.train(rows, learn)).collect()}
    score = {r.doc_id: r.score for r in quality_classifier.classify(rows, learn).collect()}
    apart = range(0, 300, 5)
    assert sum(verdict[d] == bool(d % 2) for d in apart) >= 58
    assert sum((score[d] > 0.5) == bool(d % 2) for d in apart) >= 58


def test_rule_counts_over_brute_force(documents, texts):
    for r in quality_rules.apply_rules(documents, None).collect():
        text = texts[r.doc_id] or ""
        w = words(text)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w)) and r.kept != r.base_failed


def test_languages_on_texts_kept_apart(spark, documents, nothing):
    r = np.random.default_rng(4)
    letters = {"one": list("abcde"), "two": list("vwxyz")}
    rows = [(k, " ".join("".join(r.choice(letters[name], 4)) for _ in range(20)), name) for k in range(400) for name in [("one", "two")[k % 2]]]
    made_up = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 !", "two")], "doc_id long, text string, lang string")
    found = {x.doc_id: x for x in language_id.identify(made_up, language_id.train(made_up.where("doc_id % 4 <> 2"))).collect()}
    assert sum(found[k].lang_pred == name for k, _, name in rows if k % 4 == 2) >= 98
    assert (found[900].lang_pred, found[901].lang_pred, found[900].score) == ("und", "und", 0)
    assert {x.lang_pred for x in language_id.identify(documents, language_id.train(nothing)).collect()} == {"und"}


def test_without_rows_or_labels(documents, nothing):
    none = nothing.selectExpr("doc_id", "line AS quality")
    assert quality_rules.train(documents, none) is None
    assert {r.score for r in quality_classifier.classify(documents, none).collect()} == {0.5}
    assert quality_classifier.classify(nothing, none).collect() == []
    model = ngram_model.train(nothing)
    assert ngram_model.score(nothing, model).collect() == []
    assert all(math.isfinite(r.score) for r in ngram_model.score(documents, model).collect())


def test_stored_counts_are_exact_and_take_few_bytes():
    r = np.random.default_rng(5)
    hashes = np.unique(r.integers(0, 1 << 64, 200_000, np.uint64))
    for width in (1, 5):
        values = r.geometric(0.7, (len(hashes), width)) * np.where(r.random((len(hashes), 1)) < 0.01, 70_000, 1)
        kept = r.random(len(hashes)) < 0.8
        bucket, place = ngram_model._places(hashes, 1)
        assert not bucket.any()
        table = ngram_model._table(place[kept], values[kept])
        assert (ngram_model._looked_up(table, place) == np.where(kept[:, None], values, 0)).all()
        assert len(ngram_model._together(table)) < 10 * kept.sum() + (1 << 18)
