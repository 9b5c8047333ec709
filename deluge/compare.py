"""Compare a Spark result with DuckDB reference SQL over the same parquet tables.

Rows are compared as multisets after rounding floating values, so row order
never matters.  Used by the tests; the views are the input tables under
their own names.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ["watersheds", "study_areas", "rating_curves", "gauge_links", "flows", "global_flows", "forecasts",
          "catalog_records", "tiles", "hand_cells", "layer_cells", "buildings", "design_flows", "stored_objects",
          "valley_tiles", "valley_cells"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _coarse(row: tuple) -> tuple:
    return tuple(("f", round(v, 3)) if isinstance(v, float) else ("v", repr(v)) for v in row)


def _close(a: list[tuple], b: list[tuple], tol: float) -> bool:
    """Rows equal after sorting, floats within ``tol``: for values that round differently at the last digit."""
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_coarse), sorted(b, key=_coarse)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return False
            elif u != v:
                return False
    return True


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, root: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against reference SQL."""
    cols = df.columns
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    ocols, orows = duckdb_rows(root, sql)
    if [c.lower() for c in ocols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} vs sql {ocols}"
    want = Counter(tuple(_norm(v, digits) for v in r) for r in orows)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    if _close(list(got.elements()), list(want.elements()), 2 * 10.0 ** -digits):
        return True, f"{sum(got.values())} rows match within {2 * 10.0 ** -digits:g}"
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark: {extra}; only in sql: {missing}")
