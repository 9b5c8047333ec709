"""Readers for the raw files flood work starts from, producing the tables the jobs read.

* hydrotable CSV (one per watershed or branch): rating-curve points of every
  catchment, with its reach, stream order and global-model link;
* watershed attribute CSV (a BOM, quoted state lists, spare empty columns,
  codes that lost their leading zeros);
* benchmark catalogue JSON: one document ``{"records": [...]}``, or one
  record per line, which splits over many tasks;
* GeoJSON polygons (study areas, watershed boundaries, building footprints):
  a FeatureCollection document, or one feature per line for large layers.

Every reader declares its schema, so nothing is inferred by an extra pass
over the data, and returns the columns of the matching input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deluge.sources.schemas import SCHEMAS
from deluge.sources.tables import require_columns

# Columns of a hydrotable CSV the rating-curve table is built from.
HYDROTABLE_COLUMNS = ["HydroID", "branch_id", "feature_id", "order_", "stage"]
# Discharge column of a hydrotable: the calibrated one when present, else the default one.
DISCHARGE_COLUMNS = ["discharge_cms", "default_discharge_cms"]

# The watershed attribute CSV, by position: FID, HUC8, LOADDATE, AREASQKM, STATES, NAME and spare columns.
HUC_ATTRIBUTES_SCHEMA = ("fid string, huc8 string, load_date string, area_sqkm string, states string, "
                         "name string, spare1 string, spare2 string")

GEOJSON_FEATURE = T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                            T.StructField("coordinates", T.StringType())])),
])


def pad_code(c: Column) -> Column:
    t = F.trim(c)
    return F.lpad(t, F.greatest(F.length(t), F.lit(8)), "0")


def read_hydrotable(spark: SparkSession, path: str, huc8: str | None = None) -> DataFrame:
    """Rating-curve rows (the ``rating_curves`` columns) from hydrotable CSV files.

    ``huc8`` names the watershed when the files carry no ``HUC8`` column.
    All fields are read as text and cast, so ids keep their exact spelling.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    require_columns(raw, HYDROTABLE_COLUMNS, "hydrotable")
    q = next((c for c in DISCHARGE_COLUMNS if c in raw.columns), None)
    if q is None:
        raise ValueError(f"hydrotable: no discharge column ({' or '.join(DISCHARGE_COLUMNS)})")
    if "HUC8" in raw.columns:
        huc = pad_code(F.col("HUC8"))
    elif huc8 is not None:
        huc = F.lit(huc8.strip().zfill(8))
    else:
        raise ValueError("hydrotable: no HUC8 column; pass huc8")
    link = F.col("LINKNO").try_cast("bigint") if "LINKNO" in raw.columns else F.lit(None).cast("bigint")
    out = raw.select(F.trim("HydroID").alias("hydro_id"), F.trim("branch_id").alias("branch_id"),
                     F.col("feature_id").try_cast("bigint").alias("feature_id"), huc.alias("huc8"),
                     F.col("order_").try_cast("int").alias("stream_order"), F.col("stage").try_cast("double").alias("stage"),
                     F.col(q).try_cast("double").alias("discharge_cms"), link.alias("link_no"))
    return out.where(F.col("hydro_id").isNotNull() & F.col("branch_id").isNotNull() & F.col("stage").isNotNull())


def read_huc_attributes(spark: SparkSession, path: str, boundaries: DataFrame | None = None) -> DataFrame:
    """The ``watersheds`` table from the attribute CSV, with boundaries joined by code when given.

    ``boundaries`` has (huc8, boundary), for instance the exterior ring of
    :func:`read_polygons` rows.  Columns are taken by position, so the BOM
    on the header and the spare trailing columns do not matter.
    """
    raw = (spark.read.schema(HUC_ATTRIBUTES_SCHEMA).option("header", True).option("enforceSchema", True)
           .option("mode", "PERMISSIVE").csv(path))
    rows = raw.where(F.col("huc8").isNotNull() & (F.trim("huc8") != "")).select(
        pad_code(F.col("huc8")).alias("huc8"), F.col("name"), F.col("states"),
        F.col("area_sqkm").try_cast("double").alias("area_sqkm"),
        F.try_to_date(F.trim("load_date"), "yyyy-MM-dd").alias("load_date"))
    if boundaries is None:
        return rows.withColumn("boundary", F.lit(None).cast(SCHEMAS["watersheds"]["boundary"].dataType))
    b = boundaries.select(pad_code(F.col("huc8")).alias("huc8"), "boundary")
    return rows.join(b, "huc8", "left").select(*SCHEMAS["watersheds"].fieldNames())


def read_catalog(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """The ``catalog_records`` table from catalogue JSON.

    ``lines=False``: documents ``{"records": [...]}`` (each document is read
    by one task, as JSON documents cannot be split); ``lines=True``: one
    record object per line.  A field holding a list or a number is kept as
    its JSON text, which the catalogue normaliser parses.
    """
    record = SCHEMAS["catalog_records"]
    if lines:
        return spark.read.schema(record).json(path)
    doc = T.StructType([T.StructField("records", T.ArrayType(record))])
    return spark.read.schema(doc).option("multiLine", True).json(path).select(F.inline("records"))


def _features(spark: SparkSession, path: str, lines: bool) -> DataFrame:
    if lines:
        return spark.read.schema(GEOJSON_FEATURE).json(path)
    doc = T.StructType([T.StructField("features", T.ArrayType(GEOJSON_FEATURE))])
    return spark.read.schema(doc).option("multiLine", True).json(path).select(F.inline("features"))


def _polygon_parts(geometry: Column) -> Column:
    """array<polygon>, polygon = array<ring>, ring = array<[x, y]>, for Polygon and MultiPolygon."""
    one = F.from_json(geometry["coordinates"], "array<array<array<double>>>")
    many = F.from_json(geometry["coordinates"], "array<array<array<array<double>>>>")
    kind = F.lower(geometry["type"])
    return F.when(kind == "polygon", F.array(one)).when(kind == "multipolygon", many)


def read_polygons(spark: SparkSession, path: str, id_property: str, name_property: str | None = None,
                  lines: bool = False, crs: int = 4326) -> DataFrame:
    """GeoJSON polygons as ``study_areas`` rows: one row per (feature, part, ring) with its points.

    Ring 0 of a part is its exterior, later rings are holes.  Features
    without the id property or with another geometry type give no rows.
    """
    f = _features(spark, path, lines).select(
        F.col("properties")[id_property].alias("area_id"),
        (F.col("properties")[name_property] if name_property else F.lit(None).cast("string")).alias("name"),
        _polygon_parts(F.col("geometry")).alias("parts"))
    parts = f.where(F.col("area_id").isNotNull()).select("area_id", "name", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select("area_id", "name", "part", F.posexplode("rings").alias("ring", "coords"))
    pts = F.transform("coords", lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    return rings.select("area_id", "name", F.col("part").cast("int"), F.col("ring").cast("int"),
                        pts.cast(SCHEMAS["study_areas"]["pts"].dataType).alias("pts"), F.lit(crs).cast("int").alias("crs"))


def read_building_footprints(spark: SparkSession, path: str, huc8: str, id_property: str | None = None,
                             lines: bool = True) -> DataFrame:
    """The ``buildings`` table from GeoJSON footprints: a row for the exterior ring of each part of a feature.

    Without an id property the id is a 64-bit hash of the footprint's
    coordinates, so the same file always gives the same ids.
    """
    f = _features(spark, path, lines)
    ident = (F.col("properties")[id_property].try_cast("bigint") if id_property
             else F.xxhash64(F.col("geometry.coordinates")))
    f = f.select(ident.alias("building_id"), F.explode_outer(_polygon_parts(F.col("geometry"))).alias("part"))
    pts = F.transform(F.get("part", F.lit(0)), lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    return f.select("building_id", F.lit(huc8.strip().zfill(8)).alias("huc8"),
                    pts.cast(SCHEMAS["buildings"]["footprint"].dataType).alias("footprint")
                    ).where(F.col("building_id").isNotNull())
