"""Flood-map enhancement jobs: feature stack, model windows, learnt surrogate, blending.

The enhancement refines a low-fidelity flood map (the inundation result)
with a model that reads eight channels per cell.  Here the model is learnt
on the cluster from the benchmark layer (:mod:`deluge.operators.surrogate`);
it scores every cell, and a 3 x 3 context layer averages the scores of the
neighbours inside each overlapping window (zero outside the window, as a
convolution over a zero-padded patch).  Cells near a window's edge therefore
get weaker context, which is why overlapping windows are blended with
weights that fall off from the window centre.

All steps are column expressions, joins and keyed aggregations; no step
gathers a tile, a window or the map into one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import features as FT
from deluge.operators import patches as P
from deluge.operators import surrogate as M
from deluge.plans import scenarios
from deluge.plans.common import DEFAULT_MAP_EVENT, report, table
from deluge.plans.maps import INUNDATE_CTES, flood_maps
from deluge.session import output_dir, path_exists

log = logging.getLogger("deluge")

# Window size of the model's patches when none is given.  Small enough that
# every tile of the tables holds whole windows; a production model uses 256.
DEFAULT_WINDOW = 16
# Score above which a blended cell is flooded.
DEFAULT_THRESHOLD = 0.5
# Radius of the context layer (1: the 3 x 3 neighbourhood).
CONTEXT_RADIUS = 1

FEATURES_COLUMNS = ["tile_id", "row", "col", *FT.FEATURE_COLUMNS]


def prepare_features(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """The eight-channel feature stack per cell of the flood map's tiles.

    Tiles where a static layer holds no value at all are reported and get
    no stack.
    """
    fm = flood_maps(spark, root, requests).select("tile_id", "row", "col", "flooded")
    stack, incomplete = FT.feature_stack(table(spark, root, "layer_cells"), fm)
    report("tiles without a full static layer stack (no features built)", incomplete)
    return stack.select(*FEATURES_COLUMNS)


def patch_windows(spark: SparkSession, root: str, m: int = DEFAULT_WINDOW) -> DataFrame:
    """Every tile cut into overlapping M x M windows (stride M div 2, zero padding)."""
    return P.windows(table(spark, root, "tiles"), m)


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "layer_cells").select("tile_id", "row", "col", F.col("benchmark").alias("label"))


def _water(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "layer_cells").where(F.col("water") == 1).select(
        "tile_id", "row", "col", F.lit(1).alias("is_water"))


def _dry_on_water(scored: DataFrame, water: DataFrame, threshold: float) -> DataFrame:
    """flooded = score > threshold, except permanent-water cells, which are 0.

    Stored cells compress so well that Spark takes them for a small table;
    the hint keeps it from broadcasting them all.
    """
    j = scored.join(water.hint("merge"), ["tile_id", "row", "col"], "left")
    wet = (F.col("score") > threshold) & F.col("is_water").isNull()
    return j.withColumn("flooded", wet.cast("int")).drop("is_water")


def _model_path(spark: SparkSession, root: str) -> str:
    return output_dir(spark, root, "models", "flood_surrogate")


def train_flood_surrogate(spark: SparkSession, root: str, requests=None,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Learn the per-cell flood classifier and map every feature cell with it.

    Trains on labelled cells of tiles at even positions in tile_id order;
    the model is saved under the shared folder and the held-out scores
    (soft IoU, cross-entropy, accuracy, CSI against the low-fidelity CSI)
    are logged and stored beside it.
    """
    stack = prepare_features(spark, root, requests)
    train, held = M.split_by_tile(stack, _labels(spark, root))
    model = M.fit(train)
    path = _model_path(spark, root)
    M.save(model, path)
    water = _water(spark, root)
    held_scored = _dry_on_water(M.score(model, held), water, threshold)
    metrics = M.held_out_metrics(held_scored)
    metrics.write.mode("overwrite").parquet(path + "_metrics")
    row = spark.read.parquet(path + "_metrics").first()
    log.warning("flood surrogate held-out scores: %s", row.asDict() if row else None)
    scored = _dry_on_water(M.score(model, stack), water, threshold)
    return scored.select("tile_id", "row", "col", "score", "flooded")


def trained_model(spark: SparkSession, root: str, requests=None):
    """The saved flood surrogate of these tables, trained first when none is saved yet."""
    path = _model_path(spark, root)
    if not path_exists(spark, path):
        train_flood_surrogate(spark, root, requests)
    return M.load(path)


def blend_patches(spark: SparkSession, root: str, m: int = DEFAULT_WINDOW,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Window predictions of the benchmark layer blended back into one value per cell.

    Each prediction window carries the layer's values (0 where it has none);
    windows that agree blend back to each cell's own value, so this job also
    shows that the windows cover every cell with positive weight.
    """
    cells = table(spark, root, "layer_cells").select(
        "tile_id", "row", "col", F.coalesce(F.col("benchmark"), F.lit(0)).cast("double").alias("pred"))
    cw = P.cell_windows(cells, table(spark, root, "tiles"), m, "cover")
    return P.blend(cw, m, threshold)


def context_predictions(scored: DataFrame, m: int, radius: int = CONTEXT_RADIUS) -> DataFrame:
    """One row per (cell, prediction window): the mean score of the cell's neighbourhood inside the window.

    This spells the window context out row by row (every cell is copied to
    its nine neighbours through one shuffle); :func:`enhance_map` computes
    the same context and blend square by square with
    :func:`deluge.operators.patches.context_blend`, which moves each cell
    about once.  Neighbours outside the window count as 0 (zero padding of the patch).
    The neighbourhood is gathered once per cell by a keyed aggregation; the
    windows are then listed per cell, so the blend that follows groups by
    the same cell key without another exchange.
    """
    offs = [(dr, dc) for dr in range(-radius, radius + 1) for dc in range(-radius, radius + 1)]
    k = float(len(offs))
    arr = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offs])
    spread = scored.select("tile_id", "row", "col", "score", F.explode(arr).alias("o")).select(
        "tile_id", (F.col("row") + F.col("o.dr")).alias("row"), (F.col("col") + F.col("o.dc")).alias("col"),
        F.struct((-F.col("o.dr")).alias("dr"), (-F.col("o.dc")).alias("dc"), "score").alias("nb"))
    gathered = (spread.groupBy("tile_id", "row", "col").agg(F.collect_list("nb").alias("nbs"))
                .where(F.exists("nbs", lambda x: (x["dr"] == 0) & (x["dc"] == 0))))
    cw = P.cell_windows(gathered, None, m, "cover")

    def inside(x):
        r, c = F.col("row") + x["dr"], F.col("col") + x["dc"]
        return (r >= F.col("r0")) & (r < F.col("r0") + m) & (c >= F.col("c0")) & (c < F.col("c0") + m)

    total = F.aggregate(F.filter("nbs", inside), F.lit(0.0), lambda acc, x: acc + x["score"])
    return cw.select("tile_id", "row", "col", "i", "j", (total / F.lit(k)).alias("pred"))


def enhance_map(spark: SparkSession, root: str, requests=None, m: int = DEFAULT_WINDOW,
                threshold: float = DEFAULT_THRESHOLD, radius: int = CONTEXT_RADIUS, scorer=None) -> DataFrame:
    """The low-fidelity flood map refined by the learnt model over overlapping windows.

    Score cells, add window context, blend the windows centre-weighted,
    threshold, and remove permanent water.  ``scorer`` maps the feature
    stack to (tile_id, row, col, score) with scores in [0, 1]; by default
    the flood surrogate saved for these tables (trained first if needed).
    """
    stack = prepare_features(spark, root, requests)
    if scorer is None:
        model = trained_model(spark, root, requests)
        scorer = lambda df: M.score(model, df)
    scored = scorer(stack).select("tile_id", "row", "col", "score")
    blended = P.context_blend(scored, m, radius)
    out = _dry_on_water(blended, _water(spark, root), threshold)
    return out.select("tile_id", "row", "col", "score", "flooded")


def neighbourhood_mean(batch):
    """A patch model without training: the flooded share of the 3 x 3 cells around each cell, less a half."""
    import numpy as np
    flooded = np.pad(np.asarray(batch[:, -1], dtype=np.float64), ((0, 0), (1, 1), (1, 1)))
    m = batch.shape[-1]
    return sum(flooded[:, i:i + m, j:j + m] for i in range(3) for j in range(3)) / 9 - 0.5


def terrain_features(spark: SparkSession, root: str, event: str = DEFAULT_MAP_EVENT) -> DataFrame:
    """The eight-channel feature stack of all terrain, with the flood maps of one event."""
    stack, incomplete = FT.feature_stack(scenarios.terrain_layers(spark, root), scenarios.maps_at(spark, root, event))
    report("tiles without a full static layer stack (no features built)", incomplete)
    return stack.select(*FEATURES_COLUMNS)


def enhance_with_model(spark: SparkSession, root: str, model=neighbourhood_mean, event: str = DEFAULT_MAP_EVENT, m: int = 32,
                       threshold: float = 0.01, windows_per_side: int = 4) -> DataFrame:
    """The flood maps of all terrain refined by a patch model over the eight-channel feature stack.

    ``model`` maps a float32 batch (n, 8, m, m) of zero-padded windows, with
    the channels in stack order, to predictions (n, m, m); it is called on
    the executors once per square of ``windows_per_side``^2 windows.  The
    window predictions are blended centre-weighted, thresholded, and
    permanent water is removed.
    """
    preds = P.score_patches(terrain_features(spark, root, event), FT.FEATURE_COLUMNS, m, model, windows_per_side)
    water = scenarios.terrain_layers(spark, root).where("water = 1").select("tile_id", "row", "col", F.lit(1).alias("is_water"))
    return _dry_on_water(P.blend(preds, m, threshold).drop("flooded"), water, threshold).select("tile_id", "row", "col", "score", "flooded")


PATCH_WINDOWS_SQL = f"""
WITH t AS (SELECT tile_id, nrows AS h, ncols AS w, {DEFAULT_WINDOW} AS m, {DEFAULT_WINDOW // 2} AS s FROM tiles),
p AS (SELECT *, h + ((s * (CAST(floor((h - m) / s) AS BIGINT) + 1) + m - h) % s + s) % s AS hp,
                w + ((s * (CAST(floor((w - m) / s) AS BIGINT) + 1) + m - w) % s + s) % s AS wp FROM t),
r AS (SELECT tile_id, h, w, m, wp, s, unnest(generate_series(0, hp - m, s)) AS r0 FROM p WHERE hp >= m),
rc AS (SELECT tile_id, h, w, m, r0, unnest(generate_series(0, wp - m, s)) AS c0 FROM r WHERE wp >= m)
SELECT tile_id, CAST(r0 AS INTEGER) AS r0, CAST(c0 AS INTEGER) AS c0,
       CAST((least(r0 + m, h) - r0) * (least(c0 + m, w) - c0) AS BIGINT) AS cells
FROM rc
"""

PREPARE_FEATURES_SQL = "WITH " + INUNDATE_CTES + """,
lc AS (SELECT * FROM layer_cells WHERE tile_id IN (SELECT tile_id FROM fmap)),
ok AS (SELECT tile_id FROM lc GROUP BY tile_id
       HAVING count(curve_number) > 0 AND count(elevation) > 0 AND count(flow_acc) > 0 AND count(lulc) > 0
          AND count(slope) > 0 AND count(soil_moisture) > 0 AND count(twi) > 0),
wet AS (SELECT DISTINCT tile_id, row, col FROM fmap WHERE flooded = 1),
z AS (SELECT tile_id, row, col, coalesce(curve_number, 0) AS cn, coalesce(elevation, 0) AS el,
             coalesce(flow_acc, 0) AS fa, coalesce(lulc, 0) AS lu, coalesce(slope, 0) AS sl,
             coalesce(soil_moisture, 0) AS sm, coalesce(twi, 0) AS tw
      FROM lc WHERE tile_id IN (SELECT tile_id FROM ok))
SELECT z.tile_id, z.row, z.col,
  (cn - 30.12) / (69.88 + 1e-7) AS curve_number,
  (el - 651.62) / (935.30 + 1e-7) AS elevation,
  ((pow(fa + 1e-6, 0.5) - 1) / 0.5 + 101.88) / (65.45 + 1e-7) AS flow_acc,
  CAST(CASE CAST(lu AS INTEGER) WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 4 THEN 3 WHEN 3 THEN 4 WHEN 8 THEN 5
       WHEN 6 THEN 6 WHEN 7 THEN 7 WHEN 5 THEN 8 WHEN 9 THEN 9 ELSE 0 END AS DOUBLE) AS lulc,
  ((pow(sl + 1e-6, 0.5) - 1) / 0.5 - 1.65) / (2.50 + 1e-7) AS slope,
  sm / (76.13 + 1e-7) AS soil_moisture,
  (tw + 11.01) / (36.40 + 1e-7) AS twi,
  CASE WHEN wet.tile_id IS NOT NULL THEN 1.0 ELSE 0.0 END AS low_fidelity
FROM z LEFT JOIN wet ON wet.tile_id = z.tile_id AND wet.row = z.row AND wet.col = z.col
"""
