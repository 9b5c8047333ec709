"""Windows, blending, context scores and the learnt surrogate, checked against brute force.

Inputs here are small made-up grids and labels built by the tests, with
odd tile sizes (smaller than a window, not a multiple of the stride).
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deluge.operators import patches as P
from deluge.operators import surrogate as M
from deluge.operators.features import FEATURE_COLUMNS
from deluge.plans import enhance

SIZES = {"t-a": (5, 7), "t-b": (16, 16), "t-c": (33, 20), "t-d": (9, 1)}
M_SIZE = 8


@pytest.fixture(scope="module")
def grid(spark):
    tiles = spark.createDataFrame([(t, h, w) for t, (h, w) in SIZES.items()], "tile_id string, nrows int, ncols int")
    cells = spark.createDataFrame([(t, r, c) for t, (h, w) in SIZES.items() for r in range(h) for c in range(w)],
                                  "tile_id string, row int, col int")
    return tiles, cells


def loop_windows(h, w, m):
    """Windows of the prediction loop: starts every m // 2 below the size, clipped at the edge."""
    s = m // 2
    return [(r, c) for r in range(0, h, s) for c in range(0, w, s)]


def pad_windows(h, w, m):
    """Windows of the padded cut, spelled out as in the definition."""
    s = m // 2
    ph = (s * ((h - m) // s + 1) + m - h) % s
    pw = (s * ((w - m) // s + 1) + m - w) % s
    rows = [r for r in range(0, h + ph, s) if r + m <= h + ph]
    cols = [c for c in range(0, w + pw, s) if c + m <= w + pw]
    return [(r, c) for r in rows for c in cols]


def test_windows_match_definition(grid):
    tiles, _ = grid
    got = {(r.tile_id, r.r0, r.c0): r.cells for r in P.windows(tiles, M_SIZE).collect()}
    want = {}
    for t, (h, w) in SIZES.items():
        for r0, c0 in pad_windows(h, w, M_SIZE):
            want[(t, r0, c0)] = max(0, min(r0 + M_SIZE, h) - r0) * max(0, min(c0 + M_SIZE, w) - c0)
    assert got == want


@pytest.mark.parametrize("rule", ["cover", "pad"])
def test_cell_windows_match_brute_force(grid, rule):
    tiles, cells = grid
    got = sorted(tuple(r) for r in P.cell_windows(cells, tiles, M_SIZE, rule)
                 .select("tile_id", "row", "col", "r0", "c0", "i", "j").collect())
    want = []
    for t, (h, w) in SIZES.items():
        wins = loop_windows(h, w, M_SIZE) if rule == "cover" else pad_windows(h, w, M_SIZE)
        for r0, c0 in wins:
            for r in range(r0, min(r0 + M_SIZE, h)):
                for c in range(c0, min(c0 + M_SIZE, w)):
                    want.append((t, r, c, r0, c0, r - r0, c - c0))
    assert got == sorted(want)


def weight_map(m):
    y, x = np.ogrid[:m, :m]
    return np.exp(-((x - m // 2) ** 2 + (y - m // 2) ** 2) / (2 * (m / 2) ** 2))


def test_blend_matches_accumulation_loop(spark, grid):
    tiles, cells = grid
    cw = P.cell_windows(cells, tiles, M_SIZE, "cover").collect()
    rnd = random.Random(7)
    preds = [(r.tile_id, r.row, r.col, r.i, r.j, rnd.random()) for r in cw]
    df = spark.createDataFrame(preds, "tile_id string, row int, col int, i int, j int, pred double")
    got = {(r.tile_id, r.row, r.col): (r.score, r.flooded) for r in P.blend(df, M_SIZE, 0.5).collect()}
    wm = weight_map(M_SIZE)
    acc, wsum = {}, {}
    for t, r, c, i, j, p in preds:
        acc[(t, r, c)] = acc.get((t, r, c), 0.0) + p * wm[i, j]
        wsum[(t, r, c)] = wsum.get((t, r, c), 0.0) + wm[i, j]
    assert set(got) == set(acc)
    for k in acc:
        s = acc[k] / (wsum[k] + 1e-8)
        assert math.isclose(got[k][0], s, rel_tol=1e-9, abs_tol=1e-12)
        assert got[k][1] == int(s > 0.5)


def test_blend_of_agreeing_windows_is_identity(spark, grid):
    tiles, cells = grid
    vals = cells.withColumn("pred", (F.col("row") * 7 + F.col("col")) % 3 / 2.0)
    out = P.blend(P.cell_windows(vals, tiles, M_SIZE, "cover"), M_SIZE, 0.4)
    j = out.join(vals, ["tile_id", "row", "col"])
    assert j.count() == cells.count()
    assert j.where(F.abs(F.col("score") - F.col("pred")) > 1e-6).count() == 0


def test_context_predictions_match_zero_padded_windows(spark):
    h, w, m = 11, 9, 6
    rnd = random.Random(3)
    grid = np.array([[rnd.random() for _ in range(w)] for _ in range(h)])
    scored = spark.createDataFrame([("t", r, c, float(grid[r, c])) for r in range(h) for c in range(w)],
                                   "tile_id string, row int, col int, score double")
    got = {(r.row, r.col, r.i, r.j): r.pred for r in enhance.context_predictions(scored, m, 1).collect()}
    want = {}
    for r0, c0 in loop_windows(h, w, m):
        patch = np.zeros((m + 2, m + 2))
        sub = grid[r0:r0 + m, c0:c0 + m]
        patch[1:1 + sub.shape[0], 1:1 + sub.shape[1]] = sub
        for i in range(sub.shape[0]):
            for j in range(sub.shape[1]):
                want[(r0 + i, c0 + j, i, j)] = patch[i:i + 3, j:j + 3].sum() / 9.0
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], abs_tol=1e-12) for k in want)


def made_up_stack(spark, n_tiles=6, size=30, seed=11):
    """Feature cells and labels: the label follows the low-fidelity map with noise and an elevation effect."""
    rnd = random.Random(seed)
    rows, labels = [], []
    for t in range(n_tiles):
        tid = f"tile-{t:02d}"
        for r in range(size):
            for c in range(size):
                elev = rnd.gauss(0, 1)
                lf = 1.0 if rnd.random() < 0.2 else 0.0
                p = 0.75 if lf else 0.05
                p = min(max(p + (0.15 if elev < -1 else 0.0), 0.0), 1.0)
                feats = [rnd.gauss(0, 1), elev, rnd.gauss(0, 1), float(rnd.randint(0, 9)), rnd.gauss(0, 1),
                         rnd.random(), rnd.gauss(0, 1), lf]
                rows.append((tid, r, c, *feats))
                label = None if rnd.random() < 0.1 else int(rnd.random() < p)
                labels.append((tid, r, c, label))
    schema = "tile_id string, row int, col int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return (spark.createDataFrame(rows, schema),
            spark.createDataFrame(labels, "tile_id string, row int, col int, label int"))


def test_surrogate_meets_held_out_law_and_repeats(spark):
    stack, labels = made_up_stack(spark)
    train, held = M.split_by_tile(stack, labels)
    assert {r.tile_id for r in train.select("tile_id").distinct().collect()} == {"tile-00", "tile-02", "tile-04"}
    model = M.fit(train)
    scored = M.score(model, held).withColumn("flooded", (F.col("score") > 0.5).cast("int"))
    m = M.held_out_metrics(scored).first()
    assert m.cells == held.count()
    assert m.csi >= m.csi_low_fidelity - 0.05
    assert m.accuracy >= 0.5
    assert 0 <= m.soft_iou <= 1 and m.cross_entropy > 0
    again = M.score(M.fit(train), held).select("tile_id", "row", "col", "score")
    a = sorted(tuple(r) for r in scored.select("tile_id", "row", "col", "score").collect())
    assert a == sorted(tuple(r) for r in again.collect())


def test_surrogate_scores_are_probabilities(spark):
    stack, labels = made_up_stack(spark, n_tiles=2, size=12, seed=5)
    train, _ = M.split_by_tile(stack, labels)
    out = M.score(M.fit(train), stack)
    assert out.count() == stack.count()
    assert out.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0


def test_enhance_jobs_on_tables(spark, small):
    feats = enhance.prepare_features(spark, small)
    out = enhance.enhance_map(spark, small)
    assert out.columns == ["tile_id", "row", "col", "score", "flooded"]
    assert out.count() == feats.count()
    assert out.groupBy("tile_id", "row", "col").count().where("count > 1").count() == 0
    water = spark.read.parquet(small + "/layer_cells.parquet").where("water = 1").select("tile_id", "row", "col")
    assert out.join(water, ["tile_id", "row", "col"]).where("flooded = 1").count() == 0
    surrogate = enhance.train_flood_surrogate(spark, small)
    assert surrogate.count() == feats.count()
    blended = enhance.blend_patches(spark, small)
    cells = spark.read.parquet(small + "/layer_cells.parquet")
    bench = cells.select("tile_id", "row", "col", F.coalesce("benchmark", F.lit(0)).alias("b"))
    assert blended.join(bench, ["tile_id", "row", "col"]).where(F.col("flooded") != F.col("b")).count() == 0
    assert blended.count() == cells.count()


def test_enhance_map_takes_any_scorer(spark, small):
    feats = enhance.prepare_features(spark, small)
    out = enhance.enhance_map(spark, small, scorer=lambda df: df.withColumn("score", F.col("low_fidelity")))
    lf = feats.select("tile_id", "row", "col", "low_fidelity")
    water = spark.read.parquet(small + "/layer_cells.parquet").where("water = 1").select(
        "tile_id", "row", "col", F.lit(1).alias("w"))
    j = out.join(lf, ["tile_id", "row", "col"]).join(water, ["tile_id", "row", "col"], "left")
    assert j.count() == feats.count()
    # water cells are never flooded and blended scores stay within [0, 1]
    assert j.where("w = 1 AND flooded = 1").count() == 0
    assert j.where("score < 0 OR score > 1").count() == 0


@pytest.mark.parametrize("m,radius,block", [(6, 1, 4), (8, 1, 256), (5, 2, 3), (4, 0, 2)])
def test_context_blend_matches_window_rows(spark, m, radius, block):
    """The square-by-square stencil equals the per-(cell, window) rows blended by a keyed aggregation."""
    rnd = random.Random(m * 10 + radius)
    rows = []
    for t, (h, w) in {"t-a": (11, 9), "t-b": (3, 14), "t-c": (17, 17)}.items():
        for r in range(h):
            for c in range(w):
                if rnd.random() < 0.85:  # holes: cells without a value
                    rows.append((t, r, c, rnd.random()))
    scored = spark.createDataFrame(rows, "tile_id string, row int, col int, score double")
    want = {(r.tile_id, r.row, r.col): r.score
            for r in P.blend(enhance.context_predictions(scored, m, radius), m).collect()}
    got = {(r.tile_id, r.row, r.col): r.score for r in P.context_blend(scored, m, radius, block).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[key], want[key], rel_tol=1e-9, abs_tol=1e-12) for key in want)


@pytest.mark.parametrize("m,g", [(8, 1), (8, 3), (5, 2), (6, 4)])
def test_score_patches_match_window_loop(spark, m, g):
    def window_model(batch):
        """A made-up patch model whose output depends on the whole window (its mean of channel 1)."""
        return batch[:, 0] * 2.0 + batch[:, 1].mean(axis=(1, 2))[:, None, None]

    rnd = random.Random(m * 7 + g)
    cells, grids = [], {}
    for t, (h, w) in {"t-a": (13, 11), "t-b": (4, 17), "t-c": (9, 9)}.items():
        a = np.zeros((2, h, w))
        have = np.zeros((h, w), dtype=bool)
        for r in range(h):
            for c in range(w):
                if rnd.random() < 0.9:  # holes: cells without a value
                    x, y = rnd.random(), rnd.random()
                    a[:, r, c] = (x, y)
                    have[r, c] = True
                    cells.append((t, r, c, x, y))
        grids[t] = (a, have)
    stack = spark.createDataFrame(cells, "tile_id string, row int, col int, x double, y double")
    got = {(r.tile_id, r.row, r.col): r.score
           for r in P.blend(P.score_patches(stack, ["x", "y"], m, window_model, g), m).collect()}
    want = {}
    for t, (a, have) in grids.items():
        h, w = have.shape
        acc = {}
        for r0, c0 in loop_windows(h, w, m):
            patch = np.zeros((1, 2, m, m), dtype=np.float32)
            sub = a[:, r0:r0 + m, c0:c0 + m]
            patch[0, :, :sub.shape[1], :sub.shape[2]] = sub
            pred = window_model(patch)[0]
            for i in range(sub.shape[1]):
                for j in range(sub.shape[2]):
                    if have[r0 + i, c0 + j]:
                        wt = math.exp(-((j - m // 2) ** 2 + (i - m // 2) ** 2) / (2 * (m / 2) ** 2))
                        pw, ws = acc.get((r0 + i, c0 + j), (0.0, 0.0))
                        acc[(r0 + i, c0 + j)] = (pw + pred[i, j] * wt, ws + wt)
        for (r, c), (pw, ws) in acc.items():
            want[(t, r, c)] = pw / (ws + 1e-8)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-5, abs_tol=1e-6) for k in want)


def test_enhance_with_model_on_tables(spark, small):
    """A model echoing the low-fidelity channel gives back the low-fidelity map, minus permanent water."""
    def echo(batch):
        return batch[:, -1]
    out = enhance.enhance_with_model(spark, small, echo, m=8)
    stack = enhance.terrain_features(spark, small)
    j = out.join(stack.select("tile_id", "row", "col", "low_fidelity"), ["tile_id", "row", "col"])
    assert out.count() == stack.select("tile_id", "row", "col").distinct().count()
    assert j.where((F.col("flooded") == 1) & (F.col("low_fidelity") == 0)).count() == 0
    assert j.where(F.abs(F.col("score") - F.col("low_fidelity")) > 1e-6).count() == 0


def test_default_patch_model_equals_row_by_row_context(spark, small):
    """The mean around each cell inside every window, once over dense patches and once as joins of cells."""
    stack = enhance.terrain_features(spark, small).select("tile_id", "row", "col", F.col("low_fidelity").alias("score"))
    context = enhance.context_predictions(stack, 32).withColumn("pred", F.col("pred") - 0.5)
    want = {(r.tile_id, r.row, r.col): r.score for r in P.blend(context, 32).collect()}
    got = {(r.tile_id, r.row, r.col): r.score for r in enhance.enhance_with_model(spark, small).collect()}
    assert set(got) == set(want) and max(want.values()) > 0.4
    assert all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in want)


def test_cells_are_never_broadcast(spark, tmp_path):
    # made-up cells; stored, they look small to Spark at any number of rows that fits a few files
    path = str(tmp_path / "cells")
    spark.range(2000).select(F.lit("t-a").alias("tile_id"), F.col("id").cast("int").alias("row"), F.lit(0).alias("col"), F.lit(0.7).alias("score"),
                             F.lit(1).alias("is_water"), F.lit(1).alias("label")).write.parquet(path)
    cells = spark.read.parquet(path)
    key = ["tile_id", "row", "col"]
    dry = enhance._dry_on_water(cells.select(*key, "score"), cells.select(*key, "is_water"), 0.5)
    train, _ = M.split_by_tile(cells.select(*key, "score"), cells.select(*key, "label"))
    for df in (dry, train):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [tile_id" in plan
        assert not [x for x in plan.splitlines() if "BroadcastHashJoin" in x and "row#" in x]
    assert dry.where("flooded = 0").count() == train.count() == 2000
