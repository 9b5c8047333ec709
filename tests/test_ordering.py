"""Bucketed running totals against a plain sequential pass."""

import random

import pytest

from deluge.operators.ordering import running_total


def brute(rows):
    out, total = {}, 0.0
    for i, (key, v) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1):
        total += v
        out[key] = (i, total)
    return out


@pytest.mark.parametrize("buckets", [1, 3, 8, 64])
def test_running_total_matches_sequential(spark, buckets):
    rnd = random.Random(7)
    # Many equal values (ties broken by key), a zero, negatives and one large value.
    rows = [(f"k{i:03d}", float(rnd.choice([1, 2, 2, 2, 5, 7]))) for i in range(60)]
    rows += [("z000", 0.0), ("n001", -3.5), ("n002", -3.5), ("big", 1e6)]
    df = spark.createDataFrame(rows, "key string, v double")
    got = {r.key: (r.position, r.running_total)
           for r in running_total(df, ["v", "key"], "v", buckets=buckets).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    for k, (pos, tot) in want.items():
        assert got[k][0] == pos
        assert got[k][1] == pytest.approx(tot, rel=1e-12, abs=1e-9)


def test_running_total_of_empty_table(spark):
    df = spark.createDataFrame([], "key string, v double")
    assert running_total(df, ["v", "key"], "v").count() == 0
