"""Flood-map jobs: inundation and the cell-level operations on a flood map.

A flood map is the inundation result for one (watershed, event): one row
per cell of the watershed's tiles with ``flooded`` 0/1 and ``depth_m``.
Maps are written once per (watershed, event) and read back by the jobs that
work on them, which cuts their lineage and lets later jobs reuse them.

The single-map jobs here (evaluate_maps, flood_minus_water, mosaic_first,
regrid_nearest, the area and point cuts) return rows keyed by tile and cell,
so their requests name one event per watershed; for several events of one
watershed use the jobs keyed by (watershed, event), such as
evaluate_all_events and the event impact report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deluge.operators import clip as CL
from deluge.operators import raster as G
from deluge.operators import series as S
from deluge.plans.curves import STAGED_SEGMENTS_CTES, map_requests, staged_segments
from deluge.plans.common import table
from deluge.session import output_dir, shared_dir
from deluge.sources.tables import append_missing, written_keys

MAP_COLUMNS = ["huc8", "event_label", "tile_id", "row", "col", "flooded", "depth_m"]
MAP_SCHEMA = T.StructType([T.StructField("huc8", T.StringType()), T.StructField("event_label", T.StringType()),
                           T.StructField("tile_id", T.StringType()), T.StructField("row", T.IntegerType()),
                           T.StructField("col", T.IntegerType()), T.StructField("flooded", T.IntegerType()),
                           T.StructField("depth_m", T.DoubleType())])


def flood_maps(spark: SparkSession, root: str, requests=None, write: bool = True) -> DataFrame:
    """Flood maps for (huc8, request) rows; by default every watershed at the default event.

    Maps are stored per watershed, event and tile; maps already stored are
    not recomputed.
    """
    req = map_requests(spark, root, requests)
    parsed = S.parsed_requests(req).where("kind <> 'invalid'")
    maps = parsed.select("huc8", "event_label").distinct()
    path = output_dir(spark, root, "flood_maps")
    done_path = output_dir(spark, root, "flood_map_keys")
    key_schema = T.StructType(MAP_SCHEMA.fields[:2])
    # Keys of every map computed so far, also of maps without cells (watersheds without tiles).
    stored_keys = written_keys(spark, done_path, key_schema, ["huc8", "event_label"]) if write else None
    if stored_keys is not None:
        # Only maps not stored yet are computed: the requests are cut before the inundation runs.
        req = parsed.join(stored_keys, ["huc8", "event_label"], "left_anti").select("huc8", "request")
        maps = maps.join(stored_keys, ["huc8", "event_label"], "left_anti")
    asked = parsed.select("huc8", "event_label").distinct()
    if stored_keys is not None and maps.isEmpty():
        stored = spark.read.schema(MAP_SCHEMA).parquet(path)
        return stored.join(F.broadcast(asked), ["huc8", "event_label"], "left_semi").select(*MAP_COLUMNS)
    stages = staged_segments(spark, root, req)
    fm = G.inundate(table(spark, root, "hand_cells"), table(spark, root, "tiles"), maps, stages)
    if not write:
        return fm
    stored = append_missing(spark, fm, path, ["huc8", "event_label"], ["huc8", "event_label", "tile_id"], gather=False)
    maps.write.mode("append").parquet(done_path)
    return stored.join(F.broadcast(asked), ["huc8", "event_label"], "left_semi").select(*MAP_COLUMNS)


def inundate(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Flood extent and depth per raster cell from height above drainage and rating curves.

    With the default requests every watershed is mapped at one event, so the
    cells (unique tile ids) key the result.
    """
    return flood_maps(spark, root, requests).select("tile_id", "row", "col", "flooded", "depth_m")


INUNDATE_CTES = STAGED_SEGMENTS_CTES + """,
cells AS (SELECT h.*, lpad(trim(t.huc8), 8, '0') AS huc8 FROM hand_cells h JOIN tiles t ON t.tile_id = h.tile_id
          WHERE lpad(trim(t.huc8), 8, '0') IN (SELECT lpad(trim(huc8), 8, '0') FROM watersheds)),
d AS (SELECT c.tile_id, c.row, c.col, max(CASE WHEN c.hydro_id <> '0' THEN s.stage - c.hand_m END) AS d
      FROM cells c LEFT JOIN staged s ON s.hydro_id = c.hydro_id AND s.huc8 = c.huc8 GROUP BY ALL),
fmap AS (SELECT tile_id, row, col, CASE WHEN d > 0 THEN 1 ELSE 0 END AS flooded, CASE WHEN d > 0 THEN d END AS depth_m
         FROM d)"""

INUNDATE_SQL = "WITH " + INUNDATE_CTES + "\nSELECT * FROM fmap"



# The point and target grid used when none are given: inside the first tile of watershed 07010205,
# and a 0.0002-degree grid of 150 x 100 cells over that tile.
DEFAULT_POINT = (-93.2285, 30.8866)
DEFAULT_TARGET_GRID = dict(x0=-93.24, y0=30.90, dx=0.0002, dy=-0.0002, nrows=150, ncols=100)
# Study area used by the area cuts when none is given (two parts over watershed 07010205).
DEFAULT_AREA_ID = "sa-010"


def evaluate_maps(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Contingency counts and scores per tile of the flood maps against the benchmark layer."""
    fm = flood_maps(spark, root, requests)
    return G.evaluate(fm, table(spark, root, "layer_cells"), ["tile_id"])


def flood_minus_water(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """The flood maps with permanent water removed."""
    return G.minus_water(flood_maps(spark, root, requests), table(spark, root, "layer_cells"))


def mosaic_first(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Each watershed's tiles merged onto one lattice, the first tile's value winning on overlaps."""
    return G.mosaic_first(flood_maps(spark, root, requests), table(spark, root, "tiles"), ["huc8"])


def regrid_nearest(spark: SparkSession, root: str, requests=None, grid: dict | None = None) -> DataFrame:
    """The flood maps moved onto a target grid by the source cell under each target centre."""
    g = grid or DEFAULT_TARGET_GRID
    return G.regrid_nearest(flood_maps(spark, root, requests), table(spark, root, "tiles"), **g)


def subset_map_by_area(spark: SparkSession, root: str, area_id: str = DEFAULT_AREA_ID, requests=None) -> DataFrame:
    """Flood-map cells whose centre lies inside a study area."""
    parts = CL.area_parts(table(spark, root, "study_areas"), area_id)
    fm = flood_maps(spark, root, requests).select("tile_id", "row", "col", "flooded")
    return CL.cells_inside(fm, table(spark, root, "tiles"), parts)


def mask_by_area(spark: SparkSession, root: str, area_id: str = DEFAULT_AREA_ID, invert: bool = False,
                 requests=None) -> DataFrame:
    """Every flood-map cell, its value kept inside the area (outside when inverted) and null elsewhere."""
    parts = CL.area_parts(table(spark, root, "study_areas"), area_id)
    fm = flood_maps(spark, root, requests).select("tile_id", "row", "col", "flooded")
    inside = CL.cells_inside(fm, table(spark, root, "tiles"), parts).select(
        "tile_id", "row", "col", F.lit(True).alias("inside"))
    keep = F.coalesce(F.col("inside"), F.lit(False)) != F.lit(bool(invert))
    return (fm.join(inside, ["tile_id", "row", "col"], "left")
            .select("tile_id", "row", "col", F.when(keep, F.col("flooded")).alias("flooded")))


def subset_map_by_point(spark: SparkSession, root: str, point: tuple[float, float] = DEFAULT_POINT,
                        requests=None) -> DataFrame:
    """Flood-map cells of the catchment that contains a point."""
    tiles, hand = table(spark, root, "tiles"), table(spark, root, "hand_cells")
    catch = CL.catchment_of_point(hand, tiles, point[0], point[1])
    b0 = hand.where(F.col("branch_id") == "0").select("tile_id", "row", "col", "hydro_id")
    fm = flood_maps(spark, root, requests)
    return (fm.join(b0, ["tile_id", "row", "col"]).join(catch, ["huc8", "hydro_id"])
            .select("tile_id", "row", "col", "flooded"))


EVALUATE_MAPS_SQL = "WITH " + INUNDATE_CTES + """
SELECT tile_id, tp, fp, fn, tn, tp / nullif(tp + fp + fn, 0) AS csi, tp / nullif(tp + fn, 0) AS pod,
  fp / nullif(tp + fp, 0) AS far, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
  2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT m.tile_id, count(*) FILTER (WHERE flooded = 1 AND benchmark = 1) AS tp,
        count(*) FILTER (WHERE flooded = 1 AND benchmark = 0) AS fp, count(*) FILTER (WHERE flooded = 0 AND benchmark = 1) AS fn,
        count(*) FILTER (WHERE flooded = 0 AND benchmark = 0) AS tn
      FROM fmap m JOIN layer_cells l ON l.tile_id = m.tile_id AND l.row = m.row AND l.col = m.col
      WHERE l.benchmark IS NOT NULL AND l.water = 0 GROUP BY m.tile_id)
"""

FLOOD_MINUS_WATER_SQL = "WITH " + INUNDATE_CTES + """
SELECT m.tile_id, m.row, m.col, CASE WHEN m.flooded = 1 AND coalesce(l.water, 0) <> 1 THEN 1 ELSE 0 END AS flooded
FROM fmap m LEFT JOIN layer_cells l ON l.tile_id = m.tile_id AND l.row = m.row AND l.col = m.col
"""

MOSAIC_FIRST_SQL = "WITH " + INUNDATE_CTES + """,
mc AS (SELECT lpad(trim(t.huc8), 8, '0') AS huc8, m.*, t.x0, t.y0, t.dx, t.dy FROM fmap m JOIN tiles t ON t.tile_id = m.tile_id
       WHERE m.flooded IS NOT NULL),
o AS (SELECT huc8, min(x0) AS ox0, max(y0) AS oy0 FROM mc GROUP BY huc8),
pos AS (SELECT mc.huc8, CAST(round((x0 - ox0) / dx) AS INTEGER) + col AS ix, CAST(round((y0 - oy0) / dy) AS INTEGER) + row AS iy,
               tile_id, flooded FROM mc JOIN o ON o.huc8 = mc.huc8)
SELECT huc8, ix, iy, arg_min(flooded, tile_id) AS flooded, min(tile_id) AS source_tile FROM pos GROUP BY huc8, ix, iy
"""


def _regrid_sql():
    g = DEFAULT_TARGET_GRID
    return "WITH " + INUNDATE_CTES + f""",
tgt AS (SELECT r AS row, c AS col, {g['x0']!r} + (c + 0.5) * {g['dx']!r} AS x, {g['y0']!r} + (r + 0.5) * {g['dy']!r} AS y
        FROM range(0, {g['nrows']}) a(r), range(0, {g['ncols']}) b(c)),
src AS (SELECT m.tile_id, m.row, m.col, m.flooded, t.x0, t.y0, t.dx, t.dy, t.nrows, t.ncols
        FROM fmap m JOIN tiles t ON t.tile_id = m.tile_id WHERE m.flooded IS NOT NULL)
SELECT CAST(g.row AS INTEGER) AS row, CAST(g.col AS INTEGER) AS col, arg_min(s.flooded, s.tile_id) AS flooded
FROM tgt g JOIN src s ON s.col = floor((g.x - s.x0) / s.dx) AND s.row = floor((g.y - s.y0) / s.dy)
GROUP BY g.row, g.col
"""


REGRID_NEAREST_SQL = _regrid_sql()


def _inside_sql(px: str, py: str, pts: str) -> str:
    return (f"(list_sum(list_transform(range(1, len({pts})), lambda i: CASE WHEN ({pts}[i].y > {py}) <> ({pts}[i + 1].y > {py})"
            f" AND {px} < {pts}[i].x + ({py} - {pts}[i].y) * ({pts}[i + 1].x - {pts}[i].x) / ({pts}[i + 1].y - {pts}[i].y)"
            f" THEN 1 ELSE 0 END)) % 2 = 1)")


AREA_CELLS_CTES = INUNDATE_CTES + f""",
parts AS (SELECT e.part, e.pts AS ext, coalesce(h.holes, []) AS holes
          FROM study_areas e LEFT JOIN (SELECT part, list(pts) AS holes FROM study_areas
                                        WHERE area_id = '{DEFAULT_AREA_ID}' AND ring >= 1 GROUP BY part) h ON h.part = e.part
          WHERE e.area_id = '{DEFAULT_AREA_ID}' AND e.ring = 0),
cc AS (SELECT m.tile_id, m.row, m.col, m.flooded, t.x0 + (m.col + 0.5) * t.dx AS cx, t.y0 + (m.row + 0.5) * t.dy AS cy
       FROM fmap m JOIN tiles t ON t.tile_id = m.tile_id),
ins AS (SELECT DISTINCT cc.tile_id, cc.row, cc.col FROM cc, parts p
        WHERE {_inside_sql('cc.cx', 'cc.cy', 'p.ext')}
          AND NOT list_bool_or(list_transform(p.holes, lambda h: {_inside_sql('cc.cx', 'cc.cy', 'h')})) IS TRUE)"""

SUBSET_MAP_BY_AREA_SQL = "WITH " + AREA_CELLS_CTES + """
SELECT cc.tile_id, cc.row, cc.col, cc.flooded FROM cc JOIN ins USING (tile_id, row, col)
"""

MASK_BY_AREA_SQL = "WITH " + AREA_CELLS_CTES + """
SELECT cc.tile_id, cc.row, cc.col, CASE WHEN ins.tile_id IS NOT NULL THEN cc.flooded END AS flooded
FROM cc LEFT JOIN ins USING (tile_id, row, col)
"""

SUBSET_MAP_BY_POINT_SQL = "WITH " + INUNDATE_CTES + f""",
tl AS (SELECT tile_id, lpad(trim(huc8), 8, '0') AS huc8,
         CAST(floor(({DEFAULT_POINT[1]!r} - y0) / dy) AS INTEGER) AS prow, CAST(floor(({DEFAULT_POINT[0]!r} - x0) / dx) AS INTEGER) AS pcol
       FROM tiles),
first AS (SELECT huc8, arg_min(tile_id, tile_id) AS tile_id, arg_min(prow, tile_id) AS prow, arg_min(pcol, tile_id) AS pcol
          FROM tl WHERE prow BETWEEN 0 AND (SELECT nrows FROM tiles t WHERE t.tile_id = tl.tile_id) - 1
                    AND pcol BETWEEN 0 AND (SELECT ncols FROM tiles t WHERE t.tile_id = tl.tile_id) - 1 GROUP BY huc8),
catch AS (SELECT f.huc8, h.hydro_id FROM first f JOIN hand_cells h ON h.tile_id = f.tile_id AND h.row = f.prow
          AND h.col = f.pcol AND h.branch_id = '0' WHERE h.hydro_id <> '0')
SELECT m.tile_id, m.row, m.col, m.flooded FROM fmap m JOIN tl ON tl.tile_id = m.tile_id
JOIN hand_cells h ON h.tile_id = m.tile_id AND h.row = m.row AND h.col = m.col AND h.branch_id = '0'
JOIN catch c ON c.huc8 = tl.huc8 AND c.hydro_id = h.hydro_id
"""


def evaluate_all_events(spark: SparkSession, root: str, tier: str | None = None) -> DataFrame:
    """Contingency per tile for every (watershed, event) the benchmark catalogue lists, in one run.

    Events come from the catalogue (a day, or the top of an hour); results
    are stored per watershed and event, and events already stored are not
    evaluated again.
    """
    from deluge.operators import catalog as K
    req = K.event_requests(K.normalize(table(spark, root, "catalog_records")), tier)
    asked = S.parsed_requests(req).where("kind <> 'invalid'").select("huc8", "event_label").distinct()
    fm = flood_maps(spark, root, req)
    ev = G.evaluate(fm, table(spark, root, "layer_cells"), ["huc8", "event_label", "tile_id"])
    stored = append_missing(spark, ev, output_dir(spark, root, "evaluations"), ["huc8", "event_label"],
                            ["huc8", "event_label"])
    return stored.join(asked, ["huc8", "event_label"], "left_semi").select(*ev.columns)


# Watershed and study area used by the clip decision when none are given.
DEFAULT_CLIP = ("07010205", "sa-010")


def clip_all_or_none(spark: SparkSession, root: str, huc8: str = DEFAULT_CLIP[0],
                     area_id: str = DEFAULT_CLIP[1]) -> DataFrame:
    """Per tile of a watershed: whether its box overlaps the study area's box, and whether all do."""
    tiles = table(spark, root, "tiles").where(S.pad_huc(F.col("huc8")) == huc8.strip().zfill(8))
    return CL.clip_decisions(tiles, table(spark, root, "study_areas"), area_id).select("tile_id", "overlaps", "clipped")


def stack_availability(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Per tile of the mapped watersheds: static layers with data, and whether a feature stack can be built."""
    from deluge.sources.schemas import STATIC_LAYERS
    fm = flood_maps(spark, root, requests)
    mapped = fm.select("huc8").distinct()
    tiles = G.tile_extent(table(spark, root, "tiles")).select("tile_id", "huc8").join(mapped, "huc8", "left_semi")
    layers = (table(spark, root, "layer_cells").groupBy("tile_id")
              .agg(*[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in STATIC_LAYERS]))
    present = sum(F.coalesce(F.col(c), F.lit(0)) for c in STATIC_LAYERS).cast("int")
    has_map = fm.select("tile_id").distinct().withColumn("m", F.lit(True))
    return (tiles.join(layers, "tile_id", "left").join(has_map, "tile_id", "left")
            .select("tile_id", present.alias("layers_present"),
                    ((present == len(STATIC_LAYERS)) & F.coalesce(F.col("m"), F.lit(False))).alias("available")))


CLIP_ALL_OR_NONE_SQL = f"""
WITH a AS (SELECT min(p.x) AS axmin, max(p.x) AS axmax, min(p.y) AS aymin, max(p.y) AS aymax
           FROM (SELECT unnest(pts) AS p FROM study_areas WHERE area_id = '{DEFAULT_CLIP[1]}')),
t AS (SELECT tile_id, least(x0, x0 + ncols * dx) AS xmin, greatest(x0, x0 + ncols * dx) AS xmax,
             least(y0, y0 + nrows * dy) AS ymin, greatest(y0, y0 + nrows * dy) AS ymax
      FROM tiles WHERE lpad(trim(huc8), 8, '0') = '{DEFAULT_CLIP[0]}'),
o AS (SELECT tile_id, coalesce(least(xmax, axmax) > greatest(xmin, axmin) AND least(ymax, aymax) > greatest(ymin, aymin), false) AS "overlaps"
      FROM t, a)
SELECT tile_id, "overlaps", (SELECT bool_and("overlaps") FROM o) AS clipped FROM o
"""

STACK_AVAILABILITY_SQL = "WITH " + INUNDATE_CTES + """,
mh AS (SELECT DISTINCT lpad(trim(t.huc8), 8, '0') AS huc8 FROM fmap m JOIN tiles t ON t.tile_id = m.tile_id),
lp AS (SELECT tile_id, CAST((max(curve_number) IS NOT NULL)::INT + (max(elevation) IS NOT NULL)::INT + (max(flow_acc) IS NOT NULL)::INT
          + (max(lulc) IS NOT NULL)::INT + (max(slope) IS NOT NULL)::INT + (max(soil_moisture) IS NOT NULL)::INT
          + (max(twi) IS NOT NULL)::INT AS INTEGER) AS n FROM layer_cells GROUP BY tile_id)
SELECT t.tile_id, coalesce(lp.n, 0) AS layers_present,
       coalesce(lp.n, 0) = 7 AND t.tile_id IN (SELECT tile_id FROM fmap) AS available
FROM tiles t LEFT JOIN lp ON lp.tile_id = t.tile_id WHERE lpad(trim(t.huc8), 8, '0') IN (SELECT huc8 FROM mh)
"""


# Requests used by the map pick when none are given: the event day and an hour of it.
DEFAULT_PICK_REQUESTS = ["2016-10-08", "2016-10-08 15:00:00"]


def map_name(huc8, event_label):
    """Name of a stored flood map: NWM_<event label>_<huc8>_inundation."""
    return F.concat(F.lit("NWM_"), event_label, F.lit("_"), huc8, F.lit("_inundation"))


def stored_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every stored flood map: (huc8, event_label, map_name, written_at), from the files' own metadata."""
    from deluge.session import path_exists
    path = output_dir(spark, root, "flood_maps")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "huc8 string, event_label string, map_name string, written_at timestamp")
    files = spark.read.schema(MAP_SCHEMA).parquet(path).select(
        "huc8", "event_label", F.col("_metadata.file_modification_time").alias("t"))
    g = files.groupBy("huc8", "event_label").agg(F.max("t").alias("written_at"))
    return g.select("huc8", "event_label", map_name(F.col("huc8"), F.col("event_label")).alias("map_name"),
                    "written_at")


def newest_map(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Per (watershed, request): the stored map to evaluate.

    Maps missing for the requests are made and stored first.  An instant
    takes the map of that instant; a day takes the first map by name among
    the maps of that day (an hourly map of the day sorts before the day map).
    Where one map was written more than once, the newest write wins.
    """
    from deluge.plans.common import requests_for, watershed_codes
    req = requests if requests is not None else requests_for(watershed_codes(spark, root), DEFAULT_PICK_REQUESTS)
    req = map_requests(spark, root, req)
    flood_maps(spark, root, req)
    asked = (S.parsed_requests(req).where("kind <> 'invalid'")
             .select("huc8", "request", "kind", F.col("event_label").alias("asked"),
                     F.substring("event_label", 1, 8).alias("ymd")).distinct())
    cand = stored_maps(spark, root).withColumn("ymd", F.substring("event_label", 1, 8))
    j = asked.join(cand, ["huc8", "ymd"])
    j = j.where((F.col("kind") == "date") | (F.col("event_label") == F.col("asked")))
    order = F.when(F.col("kind") == "date", F.struct("map_name", F.lit(0).cast("long").alias("age"))).otherwise(
        F.struct(F.lit("").alias("map_name"), (-F.unix_micros("written_at")).alias("age")))
    best = j.groupBy("huc8", "request").agg(F.min(F.struct(order.alias("o"), "event_label", "map_name",
                                                           "written_at")).alias("b"))
    return best.select("huc8", "request", "b.event_label", "b.map_name", "b.written_at")


def evaluation_inputs(spark: SparkSession, root: str, mosaic: bool = True, tier: str | None = None) -> DataFrame:
    """For every benchmark record with an event: its watersheds, event and flood maps.

    The event is a day or hour, a range of days or a return period.
    Mosaicked (default): one grid per record, the watersheds' maps merged
    with the first tile winning on overlaps (ix, iy, flooded, source_tile).
    Otherwise one map per watershed (huc8, tile_id, row, col, flooded).
    """
    from deluge.functions import catalog as C
    from deluge.operators import catalog as K
    from deluge.plans import scenarios
    recs = scenarios.record_events(K.normalize(table(spark, root, "catalog_records"))).where("event_label is not null")
    if tier is not None:
        recs = recs.where(C.tier_key(F.col("tier")) == C.tier_key(F.lit(tier)))
    shared_dir(spark)
    recs = recs.checkpoint()
    linked = K.per_watershed(recs).select("file_name", "huc8", "event_label").distinct()
    fm = scenarios.record_maps(spark, root, recs)
    cells = fm.join(F.broadcast(linked), ["huc8", "event_label"])
    if not mosaic:
        return cells.select("file_name", "huc8", "event_label", "tile_id", "row", "col", "flooded")
    # Where each record's tiles lie is found once per stored map, not from the cells repeated for each record.
    spans = G.map_spans(fm, ["huc8", "event_label"])
    return G.mosaic_first(cells, scenarios.terrain_tiles(spark, root), ["file_name", "event_label"], linked.join(spans, ["huc8", "event_label"]))
