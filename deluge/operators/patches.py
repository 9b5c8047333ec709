"""Overlapping square windows over tiles, and blending of per-window predictions.

A window of size M starts at rows and columns that are multiples of the
stride s = M div 2, so every cell lies in at most two windows per axis (four
in all).  Work is always driven from the cells: each cell lists its own
windows with a bounded ``sequence``, so no window-by-cell product is formed
and a window never has to be gathered into one task unless a scorer asks
for it.

Two window rules exist:

* ``"pad"`` (cutting a tile into model batches): the tile is padded with
  zeros at the bottom and right by pad = (M - H) mod s so that windows fit
  exactly; a tile smaller than M after padding has no window.
* ``"cover"`` (prediction): windows start at 0, s, 2s, ... below the tile
  size, and a window running past the tile edge is padded on the fly, so
  every cell is covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLEND_EPS = 1e-8


def check_size(m: int) -> int:
    if m < 2:
        raise ValueError("window size must be at least 2")
    return m


def padded_extent(n: Column, m: int) -> Column:
    """Rows (or columns) after zero padding: n + ((s * ((n - m) div s + 1) + m - n) mod s)."""
    s = m // 2
    k = F.floor((n - F.lit(m)) / F.lit(s)) + 1
    pad = F.pmod(F.lit(s) * k + F.lit(m) - n, F.lit(s))
    return (n + pad).cast("int")


def windows(tiles: DataFrame, m: int) -> DataFrame:
    """(tile_id, r0, c0, cells): the padded windows of every tile and their count of real cells."""
    s = check_size(m) // 2
    hp, wp = padded_extent(F.col("nrows"), m), padded_extent(F.col("ncols"), m)
    starts = lambda ext: F.when(ext >= m, F.sequence(F.lit(0), ext - m, F.lit(s))).otherwise(
        F.array().cast("array<int>"))
    w = (tiles.select("tile_id", "nrows", "ncols", starts(hp).alias("rs"), starts(wp).alias("cs"))
         .select("tile_id", "nrows", "ncols", F.explode("rs").alias("r0"), "cs")
         .select("tile_id", "nrows", "ncols", "r0", F.explode("cs").alias("c0")))
    h = F.least(F.col("r0") + m, F.col("nrows")) - F.col("r0")
    v = F.least(F.col("c0") + m, F.col("ncols")) - F.col("c0")
    return w.select("tile_id", F.col("r0").cast("int"), F.col("c0").cast("int"),
                    (F.greatest(h, F.lit(0)) * F.greatest(v, F.lit(0))).cast("long").alias("cells"))


def _starts_of(pos: Column, m: int, last: Column | None) -> Column:
    """Window starts (multiples of s) whose window [start, start + m) holds ``pos``."""
    s = m // 2
    lo = F.greatest(F.ceil((pos - F.lit(m - 1)) / F.lit(s)), F.lit(0)) * s
    hi = F.floor(pos / F.lit(s)) * s
    if last is not None:
        hi = F.least(hi, F.floor(last / F.lit(s)) * s)
    return F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int"), F.lit(s))).otherwise(
        F.array().cast("array<int>"))


def cell_windows(cells: DataFrame, tiles: DataFrame, m: int, rule: str = "cover") -> DataFrame:
    """Every cell repeated once per window holding it, with r0, c0 and the cell's offsets i, j in it.

    ``cells`` needs tile_id, row, col.  With the "pad" rule only the windows
    of :func:`windows` are used; with "cover" the prediction windows.
    """
    check_size(m)
    if rule not in ("pad", "cover"):
        raise ValueError(f"unknown window rule {rule!r}")
    if rule == "pad":
        g = tiles.select("tile_id", (padded_extent(F.col("nrows"), m) - m).alias("last_r"),
                         (padded_extent(F.col("ncols"), m) - m).alias("last_c"))
        j = cells.join(g, "tile_id")
        rs, cs = _starts_of(F.col("row"), m, F.col("last_r")), _starts_of(F.col("col"), m, F.col("last_c"))
    else:
        j, rs, cs = cells, _starts_of(F.col("row"), m, None), _starts_of(F.col("col"), m, None)
    out = j.withColumn("r0", F.explode(rs)).withColumn("c0", F.explode(cs)).drop("last_r", "last_c")
    return out.withColumn("i", F.col("row") - F.col("r0")).withColumn("j", F.col("col") - F.col("c0"))


def centre_weight(i: Column, j: Column, m: int, n: int | None = None) -> Column:
    """Gaussian weight of offset (i, j) in an M x N window, highest at (M div 2, N div 2).

    exp(-((j - N div 2)^2 + (i - M div 2)^2) / (2 (min(M, N) / 2)^2)).
    """
    n = m if n is None else n
    sigma2 = 2.0 * (min(m, n) / 2.0) ** 2
    return F.exp(-((j - F.lit(n // 2)) ** 2 + (i - F.lit(m // 2)) ** 2) / F.lit(sigma2))


def blend(predictions: DataFrame, m: int, threshold: float = 0.01, value: str = "pred",
          keys: list[str] | None = None) -> DataFrame:
    """One value per cell from overlapping window predictions, centre-weighted.

    ``predictions`` has one row per (cell, window) with the cell's offsets
    ``i, j`` in the window and the window's prediction ``value`` for it.
    score = sum(pred * w) / (sum(w) + 1e-8); flooded = score > threshold.
    The aggregation is keyed by cell, with map-side partial sums.
    """
    keys = keys or ["tile_id", "row", "col"]
    w = centre_weight(F.col("i"), F.col("j"), m)
    g = predictions.groupBy(*keys).agg(F.sum(F.col(value) * w).alias("pw"), F.sum(w).alias("w"))
    score = F.col("pw") / (F.col("w") + F.lit(BLEND_EPS))
    return g.select(*keys, score.alias("score"), (score > F.lit(threshold)).cast("int").alias("flooded"))



def context_blend(scored: DataFrame, m: int, radius: int = 1, block: int = 256) -> DataFrame:
    """Window context and centre-weighted blend of cell scores, one output score per cell.

    For every prediction window ("cover" rule) holding a cell, the window's
    prediction for it is the mean score of its (2r+1) x (2r+1) neighbourhood,
    with neighbours outside the window (or without a cell) counting as 0,
    as over a zero-padded patch.  The cell's score is the blend
    sum(pred * w) / (sum(w) + 1e-8) over those windows, w the centre weight.
    A null score counts as 0.

    A neighbourhood crosses cell boundaries, so cells are grouped into
    ``block`` x ``block`` squares of their tile, and every cell within
    ``radius`` of a neighbouring square is also sent to that square (a halo
    of about 4 r / block extra rows).  Each square is then worked on as a
    dense numpy grid of at most (block + 2r)^2 values, whatever the size of
    its tile or watershed.
    """
    import numpy as np
    import pandas as pd

    check_size(m)
    if radius < 0 or block < 1:
        raise ValueError("radius must be >= 0 and block >= 1")
    s, rad, b = m // 2, int(radius), int(block)
    k = float((2 * rad + 1) ** 2)
    sigma2 = 2.0 * (m / 2.0) ** 2
    out_schema = T.StructType([scored.schema["tile_id"], scored.schema["row"], scored.schema["col"],
                               T.StructField("score", T.DoubleType())])

    def squares(pos: str) -> Column:
        return F.sequence(F.floor((F.col(pos) - rad) / b), F.floor((F.col(pos) + rad) / b))

    spread = (scored.select("tile_id", "row", "col", "score", squares("row").alias("brs"), squares("col").alias("bcs"))
              .select("tile_id", "row", "col", "score", F.explode("brs").alias("br"), "bcs")
              .select("tile_id", "row", "col", "score", "br", F.explode("bcs").alias("bc")))

    def one_square(pdf):
        br, bc = int(pdf["br"].iat[0]), int(pdf["bc"].iat[0])
        top, left = br * b - rad, bc * b - rad
        row = pdf["row"].to_numpy(dtype=np.int64)
        col = pdf["col"].to_numpy(dtype=np.int64)
        grid = np.zeros((b + 2 * rad, b + 2 * rad))
        grid[row - top, col - left] = pdf["score"].fillna(0.0).to_numpy(dtype=np.float64)
        core = (row >= br * b) & (row < br * b + b) & (col >= bc * b) & (col < bc * b + b)
        cells = np.unique(np.stack([row[core], col[core]], axis=1), axis=0)
        if len(cells) == 0:
            return pd.DataFrame({"tile_id": pd.Series([], dtype=object), "row": np.zeros(0, np.int32),
                                 "col": np.zeros(0, np.int32), "score": np.zeros(0)})
        r, c = cells[:, 0], cells[:, 1]
        lr, lc = r - top, c - left
        offs = range(-rad, rad + 1)
        near = {(dr, dc): grid[lr + dr, lc + dc] for dr in offs for dc in offs}
        lo_r = np.maximum(np.ceil((r - (m - 1)) / s), 0).astype(np.int64) * s
        lo_c = np.maximum(np.ceil((c - (m - 1)) / s), 0).astype(np.int64) * s
        hi_r, hi_c = (r // s) * s, (c // s) * s
        pw, ws = np.zeros(len(r)), np.zeros(len(r))
        slots = -(-m // s)
        for a in range(slots):
            r0 = lo_r + a * s
            for e in range(slots):
                c0 = lo_c + e * s
                valid = (r0 <= hi_r) & (c0 <= hi_c)
                pred = np.zeros(len(r))
                for (dr, dc), v in near.items():
                    inside = (r + dr >= r0) & (r + dr < r0 + m) & (c + dc >= c0) & (c + dc < c0 + m)
                    pred += np.where(inside, v, 0.0)
                w = np.exp(-(((c - c0) - m // 2) ** 2 + ((r - r0) - m // 2) ** 2) / sigma2)
                pw += np.where(valid, pred / k * w, 0.0)
                ws += np.where(valid, w, 0.0)
        has = ws > 0
        return pd.DataFrame({"tile_id": np.full(int(has.sum()), pdf["tile_id"].iat[0], dtype=object),
                             "row": r[has].astype(np.int32), "col": c[has].astype(np.int32),
                             "score": pw[has] / (ws[has] + BLEND_EPS)})

    return spread.groupBy("tile_id", "br", "bc").applyInPandas(one_square, out_schema)


def score_patches(stack: DataFrame, channels: list[str], m: int, model, windows_per_side: int = 4) -> DataFrame:
    """Per-(cell, window) predictions of a patch model, ready for :func:`blend`.

    ``model`` is a picklable function from a float32 array of shape
    (n, len(channels), m, m), n zero-padded windows ("cover" rule), to an
    array of shape (n, m, m) or (n, 1, m, m).  Windows are gathered in
    squares of ``windows_per_side``^2 window starts; a square's cells plus a
    halo of m - m div 2 cells are laid into one dense array, every window is
    cut from it, and the square's windows go to the model as one batch.
    Each cell is sent to about (1 + 1/windows_per_side)^2 squares, against one
    copy per window (up to four) when windows are gathered one by one, and
    a square never holds more than (g s + m - s)^2 cells.
    """
    import numpy as np
    import pandas as pd

    check_size(m)
    s, g = m // 2, max(1, int(windows_per_side))
    side = g * s
    halo = m - s
    nch = len(channels)
    out_schema = T.StructType([stack.schema["tile_id"], stack.schema["row"], stack.schema["col"],
                               T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                               T.StructField("pred", T.DoubleType())])

    def squares(pos: str) -> Column:
        return F.sequence(F.floor((F.col(pos) - (m - 1)) / side), F.floor(F.col(pos) / side))

    spread = (stack.select("tile_id", "row", "col", *channels, squares("row").alias("brs"), squares("col").alias("bcs"))
              .select("*", F.explode("brs").alias("br")).drop("brs")
              .select("*", F.explode("bcs").alias("bc")).drop("bcs")
              .where((F.col("br") >= 0) & (F.col("bc") >= 0)))

    def one_square(pdf):
        br, bc = int(pdf["br"].iat[0]), int(pdf["bc"].iat[0])
        top, left = br * side, bc * side
        row = pdf["row"].to_numpy(dtype=np.int64) - top
        col = pdf["col"].to_numpy(dtype=np.int64) - left
        keep = (row >= 0) & (row < side + halo) & (col >= 0) & (col < side + halo)
        row, col = row[keep], col[keep]
        grid = np.zeros((nch, side + halo, side + halo), dtype=np.float32)
        present = np.zeros((side + halo, side + halo), dtype=bool)
        vals = pdf[channels].to_numpy(dtype=np.float32, na_value=0.0)[keep]
        grid[:, row, col] = vals.T
        present[row, col] = True
        starts = [(a, b) for a in range(0, side, s) for b in range(0, side, s) if present[a:a + m, b:b + m].any()]
        if not starts:
            return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in
                                 [("tile_id", object), ("row", np.int32), ("col", np.int32), ("i", np.int32),
                                  ("j", np.int32), ("pred", np.float64)]})
        batch = np.stack([grid[:, a:a + m, b:b + m] for a, b in starts])
        pred = np.asarray(model(batch), dtype=np.float64).reshape(len(starts), m, m)
        frames = []
        for k, (a, b) in enumerate(starts):
            ii, jj = np.nonzero(present[a:a + m, b:b + m])
            frames.append(pd.DataFrame({"row": (top + a + ii).astype(np.int32), "col": (left + b + jj).astype(np.int32),
                                        "i": ii.astype(np.int32), "j": jj.astype(np.int32), "pred": pred[k, ii, jj]}))
        out = pd.concat(frames, ignore_index=True)
        out.insert(0, "tile_id", pdf["tile_id"].iat[0])
        return out

    return spread.groupBy("tile_id", "br", "bc").applyInPandas(one_square, out_schema)
