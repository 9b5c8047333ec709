"""Line and near-duplicate removal against brute force over all pairs."""

import re

import numpy as np
import pytest

from deluge.llm import line_dedup, simhash
from deluge.llm.components import components


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lines_with_an_earlier_similar_line_go(documents, texts):
    lines = [(d, k, set(words(x))) for d, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if words(x)]
    want = {(d, k) for i, (d, k, s) in enumerate(lines) if any(5 * len(s & o) >= 4 * len(s | o) for _, _, o in lines[:i])}
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert {(d, k) for d, r in rows.items() for k in r.removed_lines} == want and len(want) > 15
    for d, text in enumerate(texts):
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (d, k) not in want)
        assert rows[d].text == kept


def test_lines_of_shuffled_and_repeated_documents(spark):
    """Documents out of a shuffle, rows that share an id, a row without an id, text ids, and a column named like the result's."""
    rows = [("a", "one two three\nfour five six"), ("b", "four five six\nseven eight nine"), ("b", "four five six\nseven eight nine"), (None, "four five six"), ("c", None)]
    made = spark.createDataFrame([(d, t, 1) for d, t in rows], "name string, body string, removed_lines int").repartition(4, "body")
    got = line_dedup.remove_repeated_lines(made, "name", "body")
    assert got.columns == ["name", "body", "removed_lines"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("a", "one two three", [1]), ("b", "seven eight nine", [0]), ("b", "seven eight nine", [0]), (None, "four five six", []), ("c", None, [])], key=str)


@pytest.mark.parametrize("most, want", [
    (1, [(2, 0, False), (3, 1, False), (4, 0, True), (5, 0, True), (8, 7, False)]),
    (2, [(2, 0, False), (3, 1, False), (4, 0, False), (4, 2, False), (5, 0, True), (5, 2, True), (8, 7, False)])])
def test_large_groups_report_their_first_candidates(most, want):
    """Groups beyond the limit give each row its first possible partners and say if there are more."""
    size, at = np.full(9, 10), np.zeros(9, np.int64)
    parity = np.array([0, 2**40 - 1, 0, 2**40 - 1, 0, 0, 2**20 - 1, 1, 0], np.uint64)
    group = np.array([1, 1, 1, 1, 1, 1, 1, 2, 2])
    row, first, more = line_dedup.candidates(group, (size, at, parity), 0.8, large=3, most=most)
    assert sorted(zip(row.tolist(), first.tolist(), more.tolist())) == want


@pytest.mark.parametrize("large", [4, 64])
def test_candidates_are_all_possible_pairs(large):
    """Groups of sets of mixed sizes and groups of near copies, against the exact bounds over all pairs."""
    r = np.random.default_rng(8)
    group = np.sort(r.integers(0, 12, 400))
    near = group % 3 == 0
    size = np.where(near, r.integers(28, 33, 400), r.integers(5, 300, 400))
    at = r.integers(0, 4, 400)
    parity = [np.where(near, np.uint64(1) << r.integers(0, 60, 400).astype(np.uint64), r.integers(0, 1 << 63, 400).astype(np.uint64)) for _ in range(2)]
    want = set()
    for i in range(400):
        for k in range(i):
            total = int(size[i] + size[k])
            apart = sum((int(x[i]) ^ int(x[k])).bit_count() for x in parity)
            if (group[i] == group[k] and 5 * min(size[i], size[k]) >= 4 * max(size[i], size[k])
                    and 9 * min(size[i] - at[i], size[k] - at[k]) >= 4 * total and 9 * apart <= total):
                want.add((i, k))
    row, other, more = line_dedup.candidates(group, (size, at, *parity), 0.8, large=large, most=400)
    assert len(row) == len(want) > 100 and set(zip(row.tolist(), other.tolist())) == want and not more.any()


def test_components_over_brute_force(spark):
    r = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in r.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(400, 460)] + [(5, 5), (None, 7)]
    root = {n: n for p in pairs for n in p if n is not None}
    for _ in range(400):
        for a, b in pairs:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    got = {x.node: x.root for x in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: m for n, m in root.items() if n != m}


@pytest.mark.parametrize("bits", range(5))
def test_prints_at_most_four_bits_apart_share_a_key(bits):
    r = np.random.default_rng(bits)
    a = r.integers(-2**63, 2**63, 2000)
    b = np.array([int(x) ^ int(sum(1 << int(k) for k in r.choice(63, bits, replace=False))) for x in a])
    found = [set(zip(*map(np.ndarray.tolist, simhash.keys(x)))) for x in (a, b)]
    assert {row for row, _ in found[0] & found[1]} == set(range(2000))


@pytest.mark.parametrize("block", [2000, 5])
def test_links_connect_what_brute_force_connects(spark, block):
    r = np.random.default_rng(1)
    prints = [int(x) for x in r.integers(-2**62, 2**62, 20)]
    for k in range(160):
        prints.append(prints[r.integers(20) if k % 2 else 3] ^ int(sum(1 << int(b) for b in r.choice(60, r.integers(1, 6), replace=False))))
    prints = sorted(set(prints))

    def groups(links):
        root = {p: p for p in prints}
        for _ in range(len(prints)):
            before = dict(root)
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root
    every = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = [tuple(x) for x in simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"), block=block).collect()]
    assert groups(found) == groups(every) and set(map(frozenset, found)) <= set(map(frozenset, every))


def test_copies_form_one_group(documents, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    first = {}
    for d, t in enumerate(texts):
        key = " ".join(words(t)).lower()
        first.setdefault(key, d)
        assert found[d].component_id == found[first[key]].component_id <= first[key]
    assert found[texts.index(None)].fingerprint == "0" * 16


def test_empty_tables(nothing):
    assert line_dedup.remove_repeated_lines(nothing).collect() == []
    assert simhash.near_duplicates(nothing).collect() == []
