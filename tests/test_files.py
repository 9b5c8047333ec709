"""Raw-file readers on small files written by the tests (all values made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F
from deluge.sources import files
from deluge.sources.schemas import SCHEMAS


def columns(schema):
    """Names and types; the jobs do not depend on nullability."""
    return [(f.name, f.dataType) for f in schema]


def test_hydrotable_rows(spark, tmp_path):
    p = tmp_path / "hydroTable_0.csv"
    p.write_text(
        "HydroID,feature_id,branch_id,order_,stage,discharge_cms,default_discharge_cms,LINKNO,HUC8\n"
        "10010001,5791828,0,3,0.0,0.0,0.0,760021611,8040101\n"
        "10010001,5791828,0,3,0.3048,1.25,1.5,760021611,8040101\n"
        "10010002,5791830,2410001,4,,2.0,2.0,,08040101\n"
        "10010003,5791831,2410001,x,0.6,3.5,3.0,77,08040101\n")
    df = files.read_hydrotable(spark, str(p))
    assert columns(df.schema) == columns(SCHEMAS["rating_curves"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("10010001", "0", 5791828, "08040101", 3, 0.0, 0.0, 760021611),
        ("10010001", "0", 5791828, "08040101", 3, 0.3048, 1.25, 760021611),
        ("10010003", "2410001", 5791831, "08040101", None, 0.6, 3.5, 77),
    ]


def test_hydrotable_needs_a_watershed(spark, tmp_path):
    p = tmp_path / "h.csv"
    p.write_text("HydroID,feature_id,branch_id,order_,stage,default_discharge_cms\n1,2,0,1,0.5,1.0\n")
    with pytest.raises(ValueError):
        files.read_hydrotable(spark, str(p))
    rows = files.read_hydrotable(spark, str(p), huc8="7010205").collect()
    assert [(r.huc8, r.discharge_cms, r.link_no) for r in rows] == [("07010205", 1.0, None)]


def test_huc_attributes_with_bom_crlf_and_spare_columns(spark, tmp_path):
    p = tmp_path / "HUC.csv"
    p.write_bytes(("﻿FID,HUC8,LOADDATE,AREASQKM,STATES,NAME,,\r\n"
                   '8,13020101,2017-09-20,8429.23,"CO,NM",Upper Rio Grande,,\r\n'
                   "27,8040101,2012-06-11,1769.42,AR, Lower Ouachita ,,\r\n"
                   ",,,,,,,\r\n").encode("utf-8"))
    ring = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]
    b = spark.createDataFrame([("8040101", ring)], "huc8 string, boundary array<struct<x double, y double>>")
    df = files.read_huc_attributes(spark, str(p), boundaries=b)
    assert columns(df.schema) == columns(SCHEMAS["watersheds"])
    got = {r.huc8: r for r in df.collect()}
    assert set(got) == {"13020101", "08040101"}
    assert got["13020101"].states == "CO,NM" and got["13020101"].name == "Upper Rio Grande"
    assert got["13020101"].area_sqkm == 8429.23 and str(got["13020101"].load_date) == "2017-09-20"
    assert got["13020101"].boundary is None
    assert len(got["08040101"].boundary) == 4 and got["08040101"].name == " Lower Ouachita "


CATALOG = [
    {"file_name": "bm_a.tif", "huc8": ["03020201", "3020202"], "tier": "Tier_4", "date_ymd": "2016-10-08",
     "return_period": None, "resolution_m": 3},
    {"file_name": "bm_b.tif", "huc8": "['07010205']", "tier": "tier 3", "return_period": 100,
     "s3_key": "a/b/bm_b.tif", "unused": {"k": 1}},
    {"file_name": "bm_c.tif"},
]


def square(x, y, d):
    return [[x, y], [x + d, y], [x + d, y + d], [x, y + d], [x, y]]


FEATURES = [
    {"type": "Feature", "properties": {"area_id": "sa-1", "name": "Holed"},
     "geometry": {"type": "Polygon", "coordinates": [square(0, 0, 4), square(1, 1, 1)]}},
    {"type": "Feature", "properties": {"area_id": "sa-2", "name": "Two parts", "pop": 12},
     "geometry": {"type": "MultiPolygon", "coordinates": [[square(10, 10, 1)], [square(20, 20, 2)]]}},
    {"type": "Feature", "properties": {"area_id": "sa-3"}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
    {"type": "Feature", "properties": {"name": "no id"},
     "geometry": {"type": "Polygon", "coordinates": [square(5, 5, 1)]}},
]


@pytest.mark.parametrize("lines", [False, True])
def test_polygons_by_part_and_ring(spark, tmp_path, lines):
    p = tmp_path / ("areas.geojsonl" if lines else "areas.geojson")
    if lines:
        p.write_text("\n".join(json.dumps(f) for f in FEATURES) + "\n")
    else:
        p.write_text(json.dumps({"type": "FeatureCollection", "features": FEATURES}))
    df = files.read_polygons(spark, str(p), "area_id", "name", lines=lines)
    assert columns(df.schema) == columns(SCHEMAS["study_areas"])
    got = sorted((r.area_id, r.name, r.part, r.ring, len(r.pts), r.crs) for r in df.collect())
    assert got == [("sa-1", "Holed", 0, 0, 5, 4326), ("sa-1", "Holed", 0, 1, 5, 4326),
                   ("sa-2", "Two parts", 0, 0, 5, 4326), ("sa-2", "Two parts", 1, 0, 5, 4326)]
    hole = df.where("area_id = 'sa-1' AND ring = 1").select(F.col("pts")[2].alias("p")).first().p
    assert (hole.x, hole.y) == (2.0, 2.0)


def test_building_footprints_have_stable_ids(spark, tmp_path):
    p = tmp_path / "buildings.geojsonl"
    p.write_text("\n".join(json.dumps(f) for f in FEATURES[:2]) + "\n")
    a = files.read_building_footprints(spark, str(p), "8040101")
    b = files.read_building_footprints(spark, str(p), "8040101")
    assert columns(a.schema) == columns(SCHEMAS["buildings"])
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    # one of the two buildings has two parts, each a row with its id
    assert ra == rb and len(ra) == 3 and len({r[0] for r in ra}) == 2
    assert {r[1] for r in ra} == {"08040101"}
    assert sorted(len(r[2]) for r in ra) == [5, 5, 5]
