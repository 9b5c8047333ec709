"""Raster operators over cell tables.

A raster is a grid table (one row per tile: corner, cell size, shape) plus
a cell table ``(tile_id, row, col, value...)``.  Cell centre of (row, col)
is ``x0 + (col + ½)·dx, y0 + (row + ½)·dy`` with ``dx > 0`` and ``dy < 0``.
Work on cells is keyed by tile then cell, so joins and aggregations spread a
large tile over many tasks by its cell keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.functions.geometry import grid_cell, grid_cells
from deluge.operators.scenarios import scenario_maps
from deluge.operators.series import pad_huc

INDEX_DEG = 0.05  # squares of the index that brings points and tiles together
SQUARE = 1024.0  # lattice positions along a side of the squares in which overlapping tiles meet


def tile_extent(tiles: DataFrame) -> DataFrame:
    """Tile boxes: xmin, xmax, ymin, ymax from corner, cell size and shape."""
    x1 = F.col("x0") + F.col("ncols") * F.col("dx")
    y1 = F.col("y0") + F.col("nrows") * F.col("dy")
    return tiles.select("tile_id", pad_huc(F.col("huc8")).alias("huc8"), "x0", "y0", "dx", "dy", "nrows", "ncols",
                        F.least("x0", x1).alias("xmin"), F.greatest("x0", x1).alias("xmax"),
                        F.least("y0", y1).alias("ymin"), F.greatest("y0", y1).alias("ymax"))


def cell_centre(x0: Column, y0: Column, dx: Column, dy: Column, row: Column, col: Column):
    return x0 + (col + 0.5) * dx, y0 + (row + 0.5) * dy


def with_centres(cells: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add cx, cy (cell centre) to cells by joining their tile's grid."""
    g = tiles.select("tile_id", "x0", "y0", "dx", "dy")
    cx, cy = cell_centre(F.col("x0"), F.col("y0"), F.col("dx"), F.col("dy"), F.col("row"), F.col("col"))
    return cells.join(g, "tile_id").withColumn("cx", cx).withColumn("cy", cy).drop("x0", "y0", "dx", "dy")


def cell_of_point(x: Column, y: Column, x0: Column, y0: Column, dx: Column, dy: Column):
    """(row, col) of the cell containing a point, by the grid's affine transform."""
    return F.floor((y - y0) / dy).cast("int"), F.floor((x - x0) / dx).cast("int")


def locate_points(points: DataFrame, tiles: DataFrame, x: str, y: str, key: list[str], within: list[str] | None = None) -> DataFrame:
    """The first tile (by tile_id) whose grid contains each point, with (row, col).

    Tiles and points meet through the squares of a coarse grid, so a point
    is only compared with tiles near it.  ``within`` names columns that a
    point and its tile must share, by default the watershed.
    """
    within = ["huc8"] if within is None else within
    ext = tile_extent(tiles)
    ext = ext.select("tile_id", *within, "x0", "y0", "dx", "dy", "nrows", "ncols", F.explode(
        grid_cells(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), INDEX_DEG)).alias("square"))
    cand = points.withColumn("square", grid_cell(F.col(x), F.col(y), INDEX_DEG)).join(ext, ["square", *within])
    r, c = cell_of_point(F.col(x), F.col(y), F.col("x0"), F.col("y0"), F.col("dx"), F.col("dy"))
    cand = cand.withColumn("row", r).withColumn("col", c).where(
        (F.col("col") >= 0) & (F.col("col") < F.col("ncols")) & (F.col("row") >= 0) & (F.col("row") < F.col("nrows")))
    best = cand.groupBy(*key).agg(F.min(F.struct("tile_id", "row", "col")).alias("t"))
    return best.select(*key, F.col("t.tile_id").alias("tile_id"), F.col("t.row").alias("row"),
                       F.col("t.col").alias("col"))


def inundate(hand_cells: DataFrame, tiles: DataFrame, maps: DataFrame, stages: DataFrame) -> DataFrame:
    """Flood extent and depth per cell from height above drainage and segment stages.

    ``maps``: (huc8, event_label) to map; ``stages``: (huc8, event_label,
    hydro_id, stage).  Every hand cell row of
    a watershed's tiles gets depth = stage − hand_m; a cell is flooded when
    the largest depth over its branches is positive.  Segments without a
    stage and catchment '0' stay dry.
    """
    return scenario_maps(hand_cells, tiles, maps.select("huc8", "event_label").distinct(), stages)


def contingency(pairs: DataFrame, keys: list[str], pred: str = "flooded", truth: str = "benchmark") -> DataFrame:
    """tp, fp, fn, tn and CSI, POD, FAR, accuracy, F1 per group of (prediction, truth) 0/1 cells.

    A score whose denominator is 0 is null.
    """
    p, t = F.col(pred), F.col(truth)
    cnt = lambda c: F.count(F.when(c, 1)).alias
    return with_scores(pairs.groupBy(*keys).agg(cnt((p == 1) & (t == 1))("tp"), cnt((p == 1) & (t == 0))("fp"),
                                                cnt((p == 0) & (t == 1))("fn"), cnt((p == 0) & (t == 0))("tn")), keys)


def with_scores(g: DataFrame, keys: list[str]) -> DataFrame:
    """Counts tp, fp, fn, tn with CSI, POD, FAR, accuracy and F1; a score whose denominator is 0 is null."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    div = F.try_divide
    return g.select(*keys, "tp", "fp", "fn", "tn", div(tp, tp + fp + fn).alias("csi"), div(tp, tp + fn).alias("pod"),
                    div(fp, tp + fp).alias("far"), div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def evaluate(fmap: DataFrame, layer_cells: DataFrame, keys: list[str]) -> DataFrame:
    """Contingency of a flood map against the benchmark layer, on benchmark cells that are not water.

    Both sides are packed first, 64 neighbouring cells of a row as the bits
    of one number, so that maps of many events meet the benchmark in few
    rows.  A map holds each cell once; a benchmark cell that is listed
    several times counts each time.
    """
    block = F.shiftright("col", 6).alias("block")
    bits = lambda kept, name: F.coalesce(F.bit_or(F.when(kept, F.expr("shiftleft(1L, col & 63)"))), F.lit(0).cast("long")).alias(name)
    each = list(dict.fromkeys([*keys, *map_keys(fmap), "tile_id"]))
    maps = fmap.groupBy(*each, "row", block).agg(bits(F.lit(True), "mapped"), bits(F.col("flooded") == 1, "wet"), bits(F.col("flooded") == 0, "dry"))
    bench = (layer_cells.where(F.col("benchmark").isNotNull() & (F.col("water") == 0))
             .groupBy("tile_id", "row", "col", "benchmark").agg(F.count("*").alias("times")))
    bench = bench.groupBy("tile_id", "row", block, "times").agg(
        bits(F.lit(True), "compared"), bits(F.col("benchmark") == 1, "truth"), bits(F.col("benchmark") == 0, "no_truth"))
    both = maps.join(bench, ["tile_id", "row", "block"]).where(F.col("mapped").bitwiseAND(F.col("compared")) != 0)
    count = lambda a, b, name: F.sum(F.bit_count(F.col(a).bitwiseAND(F.col(b))) * F.col("times")).alias(name)
    return with_scores(both.groupBy(*keys).agg(count("wet", "truth", "tp"), count("wet", "no_truth", "fp"),
                                               count("dry", "truth", "fn"), count("dry", "no_truth", "tn")), keys)


def minus_water(fmap: DataFrame, layer_cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Flooded only where the map floods and the cell is not permanent water (255 or no row: not water).

    ``keys`` name the map of each row when ``fmap`` holds several (for
    instance huc8 and event_label); they are kept in front of the cell.
    """
    keys = keys or []
    water = layer_cells.select("tile_id", "row", "col", "water")
    j = fmap.join(water, ["tile_id", "row", "col"], "left")
    wet = (F.col("flooded") == 1) & ~F.coalesce(F.col("water") == 1, F.lit(False))
    return j.select(*keys, "tile_id", "row", "col", F.when(wet, 1).otherwise(0).alias("flooded"))


def map_keys(fmap: DataFrame) -> list[str]:
    """The columns of ``fmap`` that tell its maps apart."""
    return [c for c in ("huc8", "event_label") if c in fmap.columns]


def map_spans(fmap: DataFrame, keys: list[str]) -> DataFrame:
    """The rows and columns that each tile of a map reaches over: keys, tile_id, row0, row1, col0, col1."""
    return fmap.where(F.col("flooded").isNotNull()).groupBy(*keys, "tile_id").agg(
        F.min("row").alias("row0"), F.max("row").alias("row1"), F.min("col").alias("col0"), F.max("col").alias("col1"))


def mosaic_first(fmap: DataFrame, tiles: DataFrame, group: list[str], used: DataFrame | None = None) -> DataFrame:
    """One value per lattice position of each watershed: the smallest tile_id's valid value wins.

    Positions count from the watershed's least x0 and greatest y0 among the
    map's tiles.  Only cells where tiles of a group overlap are brought
    together to pick one; all others stay in the task that reads them.
    ``used`` optionally gives the spans (see ``map_spans``) of each group's
    tiles when the caller knows them more cheaply than a pass over the cells.
    """
    keys = list(dict.fromkeys([*group, *map_keys(fmap)]))
    used = map_spans(fmap, keys) if used is None else used
    used = used.join(tiles.select("tile_id", "x0", "y0", "dx", "dy").distinct(), "tile_id")
    origin = used.groupBy(*group).agg(F.min("x0").alias("ox0"), F.max("y0").alias("oy0"))
    left, top = F.round((F.col("x0") - F.col("ox0")) / F.col("dx")).cast("int"), F.round((F.col("y0") - F.col("oy0")) / F.col("dy")).cast("int")
    box = F.struct(*[(F.col(a) + F.col(b)).alias(c) for a, b, c in (
        ("left", "col0", "ix0"), ("left", "col1", "ix1"), ("top", "row0", "iy0"), ("top", "row1", "iy1"))])
    used = used.join(origin, group).select(*keys, "tile_id", left.alias("left"), top.alias("top"), "row0", "row1", "col0", "col1").distinct()
    boxes = used.select(*keys, "tile_id", "left", "top", box.alias("box"))

    # boxes of a group meet in squares of the lattice, so that none is compared with all others
    b = lambda name, of="box": F.col(f"{of}.{name}").cast("double")
    near = boxes.withColumn("square", F.explode(grid_cells(b("ix0"), b("iy0"), b("ix1"), b("iy1"), SQUARE))).withColumn("own", F.struct(*keys, "tile_id", "left", "top"))
    other = near.select(*group, "square", F.col("own").alias("other_own"), F.col("box").alias("other"))
    overlap = ((F.col("own") != F.col("other_own")) & (b("ix0") <= b("ix1", "other")) & (b("ix1") >= b("ix0", "other"))
               & (b("iy0") <= b("iy1", "other")) & (b("iy1") >= b("iy0", "other")))
    shared = near.join(other, [*group, "square"]).where(overlap).groupBy("own").agg(F.collect_set("other").alias("others"))
    placed = boxes.withColumn("own", F.struct(*keys, "tile_id", "left", "top")).join(shared, "own", "left").select(*keys, "tile_id", "left", "top", "others")

    cells = fmap.where(F.col("flooded").isNotNull()).join(F.broadcast(placed), [*keys, "tile_id"])  # a row per tile of a map
    pos = cells.select(*group, (F.col("left") + F.col("col")).alias("ix"), (F.col("top") + F.col("row")).alias("iy"), "tile_id", "flooded", "others")
    within = F.exists("others", lambda o: F.col("ix").between(o["ix0"], o["ix1"]) & F.col("iy").between(o["iy0"], o["iy1"]))
    contested = F.col("ix").isNull() | F.col("iy").isNull() | (F.col("others").isNotNull() & F.coalesce(within, F.lit(False)))
    best = pos.where(contested).groupBy(*group, "ix", "iy").agg(F.min(F.struct("tile_id", "flooded")).alias("b"))
    return pos.where(~contested).select(*group, "ix", "iy", "flooded", F.col("tile_id").alias("source_tile")).unionByName(
        best.select(*group, "ix", "iy", F.col("b.flooded").alias("flooded"), F.col("b.tile_id").alias("source_tile")))


def regrid_nearest(fmap: DataFrame, tiles: DataFrame, x0: float, y0: float, dx: float, dy: float,
                   nrows: int, ncols: int) -> DataFrame:
    """Map values on a target grid: each target cell takes the source cell under its centre.

    Work runs from the source side: every source cell lists the few target
    cells whose centres may fall inside it (a bounded ``sequence`` range),
    the exact floor rule then keeps the true ones, and the smallest tile_id
    wins per target cell.  No target-by-source product is formed.
    """
    g = tiles.select("tile_id", F.col("x0").alias("sx0"), F.col("y0").alias("sy0"), F.col("dx").alias("sdx"),
                     F.col("dy").alias("sdy"))
    cells = fmap.where(F.col("flooded").isNotNull()).join(g, "tile_id")
    left, right = F.col("sx0") + F.col("col") * F.col("sdx"), F.col("sx0") + (F.col("col") + 1) * F.col("sdx")
    top, bottom = F.col("sy0") + F.col("row") * F.col("sdy"), F.col("sy0") + (F.col("row") + 1) * F.col("sdy")
    c_lo = F.greatest(F.floor((left - x0) / dx - 0.5) - 1, F.lit(0)).cast("int")
    c_hi = F.least(F.ceil((right - x0) / dx - 0.5) + 1, F.lit(ncols - 1)).cast("int")
    r_lo = F.greatest(F.floor((top - y0) / dy - 0.5) - 1, F.lit(0)).cast("int")
    r_hi = F.least(F.ceil((bottom - y0) / dy - 0.5) + 1, F.lit(nrows - 1)).cast("int")
    cand = (cells.where((c_lo <= c_hi) & (r_lo <= r_hi))
            .withColumn("tcol", F.explode(F.sequence(c_lo, c_hi)))
            .withColumn("trow", F.explode(F.sequence(r_lo, r_hi))))
    tx = F.lit(x0) + (F.col("tcol") + 0.5) * dx
    ty = F.lit(y0) + (F.col("trow") + 0.5) * dy
    hit = cand.where((F.floor((tx - F.col("sx0")) / F.col("sdx")) == F.col("col"))
                     & (F.floor((ty - F.col("sy0")) / F.col("sdy")) == F.col("row")))
    best = hit.groupBy("trow", "tcol").agg(F.min(F.struct("tile_id", "flooded")).alias("b"))
    return best.select(F.col("trow").alias("row"), F.col("tcol").alias("col"), F.col("b.flooded").alias("flooded"))


def regrid_bilinear(cells: DataFrame, tiles: DataFrame, targets: DataFrame, value: str) -> DataFrame:
    """Cell values resampled onto target grids by bilinear interpolation.

    ``targets`` pairs each source tile with a target grid: (tile_id, grid_id,
    gx0, gy0, gdx, gdy, gnrows, gncols).  A target cell takes the four source
    cells around its centre (in source cell-centre coordinates u, v), each
    weighted (1 - |u - col|)(1 - |v - row|); missing or null source cells
    drop out and the remaining weights are renormalised.  A target centre
    outside the source tile gets nothing from it, and where several source
    tiles cover a target cell the smallest tile_id wins.

    Work runs from the source side: each source cell lists the bounded range
    of target cells within one source cell of its centre, so no target-by-
    source product is formed.
    """
    g = tiles.select("tile_id", F.col("x0").alias("sx0"), F.col("y0").alias("sy0"), F.col("dx").alias("sdx"),
                     F.col("dy").alias("sdy"), F.col("nrows").alias("snrows"), F.col("ncols").alias("sncols"))
    src = (cells.where(F.col(value).isNotNull()).select("tile_id", "row", "col", F.col(value).alias("v"))
           .join(g, "tile_id").join(targets, "tile_id"))

    def span(lo_edge, hi_edge, t0, td, n):
        a, b = (lo_edge - t0) / td - 0.5, (hi_edge - t0) / td - 0.5
        lo = F.greatest(F.floor(F.least(a, b)), F.lit(0)).cast("int")
        hi = F.least(F.ceil(F.greatest(a, b)), n - 1).cast("int")
        return lo, hi

    c = F.col
    c_lo, c_hi = span(c("sx0") + (c("col") - 0.5) * c("sdx"), c("sx0") + (c("col") + 1.5) * c("sdx"),
                      c("gx0"), c("gdx"), c("gncols"))
    r_lo, r_hi = span(c("sy0") + (c("row") - 0.5) * c("sdy"), c("sy0") + (c("row") + 1.5) * c("sdy"),
                      c("gy0"), c("gdy"), c("gnrows"))
    cand = (src.where((c_lo <= c_hi) & (r_lo <= r_hi))
            .withColumn("tcol", F.explode(F.sequence(c_lo, c_hi)))
            .withColumn("trow", F.explode(F.sequence(r_lo, r_hi))))
    tx = c("gx0") + (c("tcol") + 0.5) * c("gdx")
    ty = c("gy0") + (c("trow") + 0.5) * c("gdy")
    px, py = (tx - c("sx0")) / c("sdx"), (ty - c("sy0")) / c("sdy")
    w = (F.greatest(1 - F.abs(px - 0.5 - c("col")), F.lit(0.0))
         * F.greatest(1 - F.abs(py - 0.5 - c("row")), F.lit(0.0)))
    inside = (px >= 0) & (px < c("sncols")) & (py >= 0) & (py < c("snrows"))
    hit = cand.withColumn("w", w).where(inside & (F.col("w") > 0))
    per_tile = (hit.groupBy("grid_id", "trow", "tcol", "tile_id")
                .agg((F.sum(c("w") * c("v")) / F.sum("w")).alias("v")))
    best = per_tile.groupBy("grid_id", "trow", "tcol").agg(F.min(F.struct("tile_id", "v")).alias("b"))
    return best.select("grid_id", F.col("trow").alias("row"), F.col("tcol").alias("col"),
                       F.col("b.v").alias(value))


def refined_grids(tiles: DataFrame, factor: int) -> DataFrame:
    """Each tile paired with its own box on a grid ``factor`` times finer (grid_id = tile_id)."""
    return tiles.select("tile_id", F.col("tile_id").alias("grid_id"), F.col("x0").alias("gx0"),
                        F.col("y0").alias("gy0"), (F.col("dx") / factor).alias("gdx"),
                        (F.col("dy") / factor).alias("gdy"), (F.col("nrows") * factor).alias("gnrows"),
                        (F.col("ncols") * factor).alias("gncols"))
