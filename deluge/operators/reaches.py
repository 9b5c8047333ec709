"""Reach lists per watershed, with the stream-order filter.

The order filter is one of ``>=n``, ``<=n``, ``>n``, ``<n`` (white space
around ignored), an integer (equality), a list of integers (membership), or
empty / 0 / None (no filter).  Any other text is rejected.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.operators.series import pad_huc

_CMP = re.compile(r"^\s*(>=|<=|>|<)\s*(-?\d+)\s*$")


def order_predicate(f, col: str = "stream_order") -> Column | None:
    """A predicate on the order column, None for no filter; ValueError when malformed."""
    c = F.col(col)
    if f is None or f is False or (isinstance(f, (int, float)) and f == 0) or (isinstance(f, (list, tuple)) and not f):
        return None
    if isinstance(f, bool):
        raise ValueError(f"order filter {f!r} is not understood")
    if isinstance(f, int):
        return c == f
    if isinstance(f, (list, tuple)):
        if not all(isinstance(v, int) and not isinstance(v, bool) for v in f):
            raise ValueError(f"order filter list must hold integers: {f!r}")
        return c.isin(list(f))
    if isinstance(f, str):
        s = f.strip()
        if s == "" or s.lower() == "none" or s == "0":
            return None
        m = _CMP.match(s)
        if m:
            op, n = m.group(1), int(m.group(2))
            return {">=": c >= n, "<=": c <= n, ">": c > n, "<": c < n}[op]
        if re.fullmatch(r"-?\d+", s):
            return c == int(s)
    raise ValueError(f"order filter {f!r} is not one of >=n, <=n, >n, <n, n or a list of n")


def reach_list(rating_curves: DataFrame, codes: DataFrame, pred: Column | None) -> DataFrame:
    """Distinct (huc8, feature_id) of the requested watersheds whose rows pass the filter.

    A null order fails every filter and passes when there is none.
    """
    rows = rating_curves.select(pad_huc(F.col("huc8")).alias("huc8"), "feature_id", "stream_order")
    rows = rows.join(codes.select(pad_huc(F.col("huc8")).alias("huc8")).distinct(), "huc8", "left_semi")
    if pred is not None:
        rows = rows.where(F.coalesce(pred, F.lit(False)))
    return rows.select("huc8", "feature_id").distinct()
