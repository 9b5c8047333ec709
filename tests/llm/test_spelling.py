"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from deluge.llm import spelling


def near(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    m = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[m + 1:] == b[m + 1:] or a[m + 1:] == b[m:] or a[m:] == b[m + 1:]


def vocabulary():
    """Made-up words with many neighbours, repeated letters and lengths around every limit."""
    r = random.Random(4)
    words = {"".join(r.choice("abé") for _ in range(r.randint(7, 9))) for _ in range(400)}
    for n in (7, 8, spelling.LONG - 1, spelling.LONG, spelling.LONG + 1, 3000):
        base = "".join(r.choice("xyz") for _ in range(n))
        words |= {base, base[1:], base[:-1], base + "q", base[:n // 2] + "q" + base[n // 2:], base[:3] + "w" + base[4:], "a" * n, "a" * (n + 1)}
    return {w: r.choice([2, 3, 40, 41, 700]) for w in words if len(w) >= 7}


def test_variants_equal_all_pairs(spark):
    words = vocabulary()
    found = {r.word: r for r in spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    forms = {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * n else None
        assert (found[w].n, found[w].n_near, found[w].form) == (n, len(others), forms[w]), w
        assert found[w].form_n == (words[best] if forms[w] else None)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root
    assert len(found) == len(words) and sum(f is not None for f in forms.values()) > 50


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Reading-READING readin1g", None, "", "abcdefg" * 9000, "abcdefg" * 9000 + " Élément élément", "élément reading"]
    counts = {r.word: r.n for r in spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert counts == Counter({"reading": 3, "abcdefg" * 9000: 2, "élément": 2})


@pytest.mark.parametrize("rows", [[], [("lonelyword", 5)]])
def test_few_words(spark, rows):
    found = spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [(r.word, r.n_near, r.form, r.root) for r in found] == [(w, 0, None, w) for w, _ in rows]
