"""Writing non-null values of one table over another, against a plain loop (made-up rows)."""

from deluge.operators.upsert import update_columns


def test_update_columns_matches_loop(spark):
    base = [("01", "a", 1.0, 10), ("02", "b", None, 20), ("03", "c", 3.0, None), ("03", "c2", 3.5, 31)]
    upd = [("01", None, 9.0, None), ("03", "z", None, 33), ("03", "y", 4.0, None), ("09", "q", 1.0, 1)]
    b = spark.createDataFrame(base, "huc8 string, name string, secs double, n int")
    u = spark.createDataFrame([(k, nm, s, n, "extra") for k, nm, s, n in upd],
                              "huc8 string, name string, secs double, n int, other string")
    got = sorted(map(tuple, update_columns(b, u, ["huc8"]).collect()), key=lambda r: (r[0], r[1]))
    want = []
    for k, nm, s, n in base:
        rows = [r for r in upd if r[0] == k]
        new = [max((r[i] for r in rows if r[i] is not None), default=None) for i in (1, 2, 3)]
        want.append((k, *[nv if nv is not None else old for nv, old in zip(new, (nm, s, n))]))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
    assert update_columns(b, u, ["huc8"]).columns == ["huc8", "name", "secs", "n"]
