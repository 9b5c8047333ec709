"""Flood depth at places a user asks about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.functions import geometry as G
from deluge.operators import raster as R
from deluge.plans.common import DEFAULT_MAP_EVENT, report
from deluge.plans.scenarios import CELL, event_requests, snapshot_discharges, staged, terrain_cells, terrain_tiles

LONLAT, ALBERS = 4326, 5070  # codes of the coordinate systems that points may be given in


def depth_at_points(spark: SparkSession, root: str, points: DataFrame, event: str = DEFAULT_MAP_EVENT) -> DataFrame:
    """Flood depth under each point of (point_id, x, y, crs) at an event.

    ``crs`` is 4326 (lon/lat) or 5070 (metres of the equal-area projection).
    ``status`` is 'flooded' or 'dry' by the point's cell, 'outside' without
    one, and 'rejected' for another ``crs`` or coordinates that are missing
    or not on Earth; rejected points are reported with the reason.  Only the
    cells under the points are looked up, each once.
    """
    lon, lat = G.albers_inverse(F.col("x"), F.col("y"))
    placed = points.select("point_id", "x", "y", "crs", F.when(F.col("crs") == LONLAT, F.col("x")).when(F.col("crs") == ALBERS, lon).alias("lon"),
                           F.when(F.col("crs") == LONLAT, F.col("y")).when(F.col("crs") == ALBERS, lat).alias("lat"))
    reason = (F.when(~F.coalesce(F.col("crs").isin(LONLAT, ALBERS), F.lit(False)), "unknown coordinate system")
              .when(F.col("x").isNull() | F.col("y").isNull(), "missing coordinate")
              .when(~G.valid_lonlat(F.col("lon"), F.col("lat")), "outside longitude +-180 or latitude +-90"))
    placed = placed.withColumn("reason", reason).checkpoint()
    report("rejected points", placed.where("reason is not null").select("point_id", "x", "y", "crs", "reason"))
    tiles = terrain_tiles(spark, root)
    cells = R.locate_points(placed.where("reason is null"), tiles, "lon", "lat", ["point_id"], within=[]).checkpoint()
    asked = cells.select(*CELL).distinct()
    stages = staged(spark, root, snapshot_discharges(spark, root, event_requests(spark, root, event))).select("huc8", "hydro_id", "stage")
    depths = (terrain_cells(spark, root).where("hydro_id <> '0'").join(asked, CELL).join(tiles.select("tile_id", "huc8"), "tile_id")
              .join(stages, ["huc8", "hydro_id"]).groupBy(*CELL).agg(F.max(F.col("stage") - F.col("hand_m")).alias("depth_m")).where("depth_m > 0"))
    status = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("tile_id").isNull(), "outside")
              .when(F.col("depth_m").isNotNull(), "flooded").otherwise("dry"))
    return (placed.join(cells, "point_id", "left").join(depths, CELL, "left")
            .select("point_id", status.alias("status"), *CELL, "depth_m"))
