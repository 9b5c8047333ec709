"""Declared schemas of the input tables.

Coordinates are lon/lat degrees; point lists are arrays of ``struct<x, y>``
with closed rings.  Times are naive UTC (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINTS = T.ArrayType(POINT)

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "watersheds": _schema(("huc8", S), ("name", S), ("states", S), ("area_sqkm", D),
                          ("load_date", DT), ("boundary", POINTS)),
    "study_areas": _schema(("area_id", S), ("name", S), ("part", I), ("ring", I),
                           ("pts", POINTS), ("crs", I)),
    "rating_curves": _schema(("hydro_id", S), ("branch_id", S), ("feature_id", L), ("huc8", S),
                             ("stream_order", I), ("stage", D), ("discharge_cms", D),
                             ("link_no", L)),
    "gauge_links": _schema(("location_id", S), ("feature_id", L), ("huc8", S), ("lon", D),
                           ("lat", D)),
    "flows": _schema(("location_id", S), ("value_time", TS), ("value", D), ("huc8", S),
                     ("ingest_time", TS)),
    "global_flows": _schema(("rivid", L), ("time", TS), ("qout", D)),
    "forecasts": _schema(("file_path", S), ("feature_id", L), ("streamflow", D)),
    "catalog_records": _schema(*[(c, S) for c in (
        "file_name", "huc8", "tier", "quality", "hwm", "date_ymd", "event_ts", "start_date_ymd",
        "end_date_ymd", "date_of_flood", "date_raw", "return_period")],
        ("resolution_m", D),
        *[(c, S) for c in ("s3_key", "tif_url", "gpkg_url", "site_id", "site")]),
    "tiles": _schema(("tile_id", S), ("huc8", S), ("x0", D), ("y0", D), ("dx", D), ("dy", D),
                     ("nrows", I), ("ncols", I), ("crs", I), ("nodata", D)),
    "hand_cells": _schema(("tile_id", S), ("branch_id", S), ("row", I), ("col", I),
                          ("hydro_id", S), ("hand_m", D)),
    "layer_cells": _schema(("tile_id", S), ("row", I), ("col", I), ("curve_number", D),
                           ("elevation", D), ("flow_acc", D), ("lulc", I), ("slope", D),
                           ("soil_moisture", D), ("twi", D), ("population", D), ("water", I),
                           ("benchmark", I)),
    "buildings": _schema(("building_id", L), ("huc8", S), ("footprint", POINTS)),
    "design_flows": _schema(("huc8", S), ("return_period", I), ("feature_id", L), ("discharge", D)),
    "stored_objects": _schema(("object_key", S), ("size_bytes", L), ("modified", TS)),
}
# Terrain along rivers: tiles as above, and cells that carry the static layers beside the height above drainage.
SCHEMAS["valley_tiles"] = SCHEMAS["tiles"]
SCHEMAS["valley_cells"] = T.StructType(SCHEMAS["hand_cells"].fields + SCHEMAS["layer_cells"].fields[3:])

# The seven static layers of the feature stack, in stack order with the flood map last.
STATIC_LAYERS = ["curve_number", "elevation", "flow_acc", "lulc", "slope", "soil_moisture", "twi"]
