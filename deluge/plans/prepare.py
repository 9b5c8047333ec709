"""From raw flood maps to the maps a model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import clip as CL
from deluge.operators import series as S
from deluge.plans.common import DEFAULT_MAP_EVENT, report, table
from deluge.plans.points import LONLAT
from deluge.plans.scenarios import CELL, MODEL_SQL, WET_CELLS_SQL, maps_at, terrain_layers, terrain_tiles
from deluge.session import output_dir
from deluge.sources.tables import overwrite

DEFAULT_PREPARE_AREA = "sa-001"


class UnknownWatershed(ValueError):
    """A watershed code without a boundary."""


class WrongCoordinates(ValueError):
    """A table in another coordinate system than longitude and latitude."""


def require_lonlat(rows: DataFrame, name: str, what: str) -> None:
    """Stop unless every row has the coordinate system of longitude and latitude."""
    others = [tuple(r) for r in rows.where(~F.col("crs").eqNullSafe(LONLAT)).select(name, "crs").distinct().limit(5).collect()]
    if others:
        raise WrongCoordinates(f"{what} not in coordinate system {LONLAT}: {others}")


def boundaries(spark: SparkSession, root: str, codes: DataFrame) -> DataFrame:
    """(huc8, boundary) of watershed codes; stops at a code that has none."""
    known = (table(spark, root, "watersheds").where("size(boundary) > 0")
             .select(S.pad_huc(F.col("huc8")).alias("huc8"), "boundary"))
    codes = codes.select(S.pad_huc(F.col("huc8")).alias("huc8")).distinct()
    unknown = [r.huc8 for r in codes.join(known, "huc8", "left_anti").limit(5).collect()]
    if unknown:
        raise UnknownWatershed(f"no boundary for watershed {', '.join(map(str, unknown))}")
    return known.join(codes, "huc8", "left_semi")


def prepare_flood_maps(spark: SparkSession, root: str, event: str = DEFAULT_MAP_EVENT, area_id: str | None = DEFAULT_PREPARE_AREA) -> DataFrame:
    """Binary flood maps on the grid of the static layers, one for each watershed with tiles.

    Cells outside the watershed's boundary and permanent water become 0, and
    so do cells outside the study area if every tile of the watershed overlaps
    it (``clipped``); tiles that miss the area are reported.  Polygons are
    filled row by row: each row of cells gets the spans that lie inside.
    """
    tiles = terrain_tiles(spark, root)
    require_lonlat(tiles, "tile_id", "tiles")
    rings = boundaries(spark, root, tiles).select("huc8", F.lit(0).alias("part"), F.lit(0).alias("ring"), F.col("boundary").alias("pts"))
    watershed_rows = CL.row_crossings(rings, tiles, ["huc8"]).withColumnRenamed("parts", "watershed")
    if area_id is None:
        decided = tiles.select("huc8", "tile_id", F.lit(False).alias("clipped"))
        area_rows = watershed_rows.select("tile_id", "row", F.col("watershed").alias("area")).limit(0)
    else:
        areas = table(spark, root, "study_areas").where(F.col("area_id") == area_id)
        require_lonlat(areas, "area_id", "study areas")
        decided = CL.clip_decisions(tiles, areas, area_id).checkpoint()
        report("tiles that miss the area", decided.where("not overlaps").select("huc8", "tile_id"))
        clipped = tiles.join(decided.where("clipped").select("tile_id"), "tile_id", "left_semi").withColumn("area_id", F.lit(area_id))
        area_rows = CL.row_crossings(areas.select("area_id", "part", "ring", "pts"), clipped, ["area_id"]).withColumnRenamed("parts", "area")
    grid = tiles.select("tile_id", "x0", "dx").join(decided.select("tile_id", "huc8", "clipped"), "tile_id")
    cells = (terrain_layers(spark, root).select(*CELL, "water").join(maps_at(spark, root, event).where("flooded = 1").select(*CELL, "flooded"), CELL, "left")
             .join(grid, "tile_id").join(watershed_rows, ["tile_id", "row"], "left").join(area_rows, ["tile_id", "row"], "left"))
    x = F.col("x0") + (F.col("col") + 0.5) * F.col("dx")
    stays = (F.col("flooded").isNotNull() & ~F.col("water").eqNullSafe(1) & CL.inside_row(F.col("watershed"), x)
             & (~F.col("clipped") | CL.inside_row(F.col("area"), x)))
    prepared = cells.select("huc8", *CELL, stays.cast("int").alias("flooded"), "clipped")
    label = "".join(c for c in event if c.isdigit())
    stored = overwrite(spark, prepared, output_dir(spark, root, "prepared_maps", label, area_id or "whole"), ["huc8"])
    return stored.select(*CELL, "flooded", "clipped")


def _inside_sql(x: str, y: str, pts: str) -> str:
    return (f"(len(list_filter(range(1, len({pts})), lambda i: ({pts}[i].y > {y}) <> ({pts}[i + 1].y > {y}) AND"
            f" {x} < {pts}[i].x + ({y} - {pts}[i].y) * ({pts}[i + 1].x - {pts}[i].x) / ({pts}[i + 1].y - {pts}[i].y))) % 2 = 1)")


# Reference SQL (DuckDB): every cell centre tested against every ring.
PREPARE_FLOOD_MAPS_SQL = "WITH " + MODEL_SQL + f""",
disch AS (SELECT DISTINCT lpad(trim(r.huc8), 8, '0') AS huc8, 1 AS ev, m.feature_id, m.q FROM rating_curves r
          JOIN (SELECT feature_id, avg(value) AS q FROM model WHERE CAST(value_time AS DATE) = DATE '{DEFAULT_MAP_EVENT}' GROUP BY ALL) m
          ON m.feature_id = r.feature_id),""" + WET_CELLS_SQL + f""",
area AS (SELECT * FROM study_areas WHERE area_id = '{DEFAULT_PREPARE_AREA}'),
box AS (SELECT min(p.x) AS w, max(p.x) AS e, min(p.y) AS s, max(p.y) AS n FROM (SELECT unnest(pts) AS p FROM area)),
clip AS (SELECT huc8, coalesce(bool_and(least(x0 + ncols * dx, e) > greatest(x0, w) AND least(y0, n) > greatest(y0 + nrows * dy, s)), false) AS clipped
         FROM terrain, box GROUP BY huc8),
cells AS (SELECT tile_id, row, col, water FROM layer_cells UNION ALL SELECT DISTINCT tile_id, row, col, water FROM valley_cells WHERE branch_id = '0'),
c AS (SELECT c.*, t.huc8, k.clipped, t.x0 + (c.col + 0.5) * t.dx AS x, t.y0 + (c.row + 0.5) * t.dy AS y
      FROM cells c JOIN terrain t ON t.tile_id = c.tile_id JOIN clip k ON k.huc8 = t.huc8),
inside AS (SELECT DISTINCT c.tile_id, c.row, c.col FROM c, area a WHERE c.clipped AND a.ring = 0 AND {_inside_sql('c.x', 'c.y', 'a.pts')}
           AND NOT EXISTS (SELECT 1 FROM area h WHERE h.part = a.part AND h.ring <> 0 AND {_inside_sql('c.x', 'c.y', 'h.pts')}))
SELECT c.tile_id, c.row, c.col, CASE WHEN w.d IS NOT NULL AND c.water <> 1 AND {_inside_sql('c.x', 'c.y', 'b.boundary')}
         AND (NOT c.clipped OR i.tile_id IS NOT NULL) THEN 1 ELSE 0 END AS flooded, c.clipped
FROM c JOIN watersheds b ON lpad(trim(b.huc8), 8, '0') = c.huc8 LEFT JOIN wet w ON w.tile_id = c.tile_id AND w.row = c.row AND w.col = c.col
LEFT JOIN inside i ON i.tile_id = c.tile_id AND i.row = c.row AND i.col = c.col
"""
