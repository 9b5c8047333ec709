"""Jobs that map many events at once, against rows worked out by hand on made-up tables."""

import datetime as dt

import made_tables as made
import pytest
from pyspark.sql import functions as F

from deluge.functions import geometry
from deluge.operators import scenarios as M
from deluge.plans import points, prepare

DAY = lambda n: dt.date(2020, 1, n)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    record = dict.fromkeys(("quality", "hwm", "date_ymd", "event_ts", "start_date_ymd", "end_date_ymd", "date_of_flood", "date_raw", "return_period"))
    catalog = [{"file_name": "range", "huc8": "['1010101', '02020202']", "tier": "HWM", "start_date_ymd": "2020-01-01", "end_date_ymd": "2020-01-02"},
               {"file_name": "period", "huc8": "01010101", "tier": "Tier 4", "return_period": "100"},
               {"file_name": "day", "huc8": "01010101", "tier": "1", "date_ymd": "2020-01-01"},
               {"file_name": "hour", "huc8": "01010101", "tier": "1", "date_of_flood": "20200106T03"},
               {"file_name": "nothing", "huc8": "01010101", "tier": "1"}, {"file_name": "elsewhere", "huc8": "02020202", "tier": "1", "date_ymd": "2020-01-01"}]
    fields = [f.name for f in made.SCHEMAS["catalog_records"]]
    rows = [tuple((record | r).get(name) for name in fields) for r in catalog]
    return made.write(spark, tmp_path_factory.mktemp("made"), catalog_records=rows)


def wet(df, *more):
    return {tuple(r[c] for c in (*more, "tile_id", "row", "col")): None if r.depth_m is None else round(r.depth_m, 6)
            for r in df.collect() if r.depth_m is not None}


VALLEY = lambda depth, *more: {(*more, "b", r, c): depth for r in range(2) for c in range(3)}


def test_blocks_make_up_every_range(spark):
    daily = [(1, d, float((d * 37) % 101)) for d in range(5000, 9500) if d % 3]
    ranges = [(a, b) for a in (4990, 5000, 5001, 5063) for b in (5000, 5001, 5064, 7047, 9600) if a <= b]
    blocks = M.range_blocks(spark.createDataFrame(ranges, "first long, last long"))
    assert blocks.count() < 40 * len(ranges)
    found = blocks.join(M.block_maxima(spark.createDataFrame(daily, "feature_id long, day long, value double")), ["level", "block"])
    got = {(r.first, r.last): r.top for r in found.groupBy("first", "last").agg(F.max("value").alias("top")).collect()}
    want = {(a, b): max((v for _, d, v in daily if a <= d <= b), default=None) for a, b in ranges}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_depth_at_points(spark, root):
    metres = spark.range(1).select(*geometry.albers(F.lit(12.5), F.lit(0.5))).first()
    rows = [(1, 10.5, 1.5, 4326), (2, 10.0, 2.0, 4326), (3, 12.5, 1.5, 4326), (4, 13.5, 0.5, 4326), (5, 9.99, 1.0, 4326), (6, None, 1.0, 4326), (7, 10.5, 95.0, 4326),
            (8, 10.5, 1.5, 3857), (9, *metres, 5070), (10, 9e9, 0.0, 5070), (11, 10.5, 1.5, None), (12, 11.5, 0.5, 4326)]
    found = {r.point_id: tuple(r)[1:] for r in points.depth_at_points(
        spark, root, spark.createDataFrame(rows, "point_id long, x double, y double, crs int"), "2020-01-01").collect()}
    # point 2 is the upper left corner, which belongs to the cell
    rejected, outside = ("rejected", *[None] * 4), ("outside", *[None] * 4)
    assert found == {1: ("flooded", "a", 0, 0, 0.5), 2: ("flooded", "a", 0, 0, 0.5), 3: ("dry", "a", 0, 2, None), 4: ("flooded", "b", 1, 1, 1.3),
                     5: outside, 6: rejected, 7: rejected, 8: rejected, 9: ("dry", "a", 1, 2, None), 10: rejected, 11: rejected, 12: ("dry", "a", 1, 1, None)}


def test_inverse_projection(spark):
    grid = spark.range(0, 81).select((F.col("id") % 9 * 40 - 160.0).alias("lon"), (F.floor(F.col("id") / 9) * 20 - 80.0).alias("lat"))
    x, y = geometry.albers(F.col("lon"), F.col("lat"))
    lon, lat = geometry.albers_inverse(F.col("x"), F.col("y"))
    back = grid.withColumns({"x": x, "y": y}).where("abs(lon + 96) < 170").select((lon - F.col("lon")).alias("a"), (lat - F.col("lat")).alias("b"))
    assert back.agg(F.max(F.greatest(F.abs("a"), F.abs("b")))).first()[0] < 1e-9


def prepared(spark, root, area):
    rows = prepare.prepare_flood_maps(spark, root, "2020-01-02", area).collect()
    assert len(rows) == 12
    return {(r.tile_id, r.row, r.col) for r in rows if r.flooded}, {r.clipped for r in rows}


def test_prepared_maps(spark, root):
    # the boundary leaves out the upper row, whose centres lie on its edge; (0, 1) would be water
    lower = {("a", 1, 0), ("b", 1, 0), ("b", 1, 1), ("b", 1, 2)}
    assert prepared(spark, root, None) == (lower, {False})
    assert prepared(spark, root, "far") == (lower, {False})
    assert prepared(spark, root, "box") == (lower, {False})  # tile b only touches the box
    with pytest.raises(prepare.WrongCoordinates):
        prepare.prepare_flood_maps(spark, root, "2020-01-02", "metres")


def test_maps_cut_to_an_area_with_a_hole(spark, tmp_path):
    area = [("wide", "Wide", 0, 0, made.ring(10.2, -5, 14.2, 5), 4326), ("wide", "Wide", 0, 1, made.ring(12.2, -5, 12.8, 1), 4326),
            ("wide", "Wide", 1, 0, made.ring(14.4, -5, 15, 0.7), 4326)]
    root = made.write(spark, tmp_path / "t", study_areas=area, watersheds=[(made.HUC, "Made", "XX", 1.0, None, made.ring(10, 0, 20, 2))])
    flooded, clipped = prepared(spark, root, "wide")
    assert clipped == {True}
    assert flooded == {("a", 0, 0), ("a", 1, 0), ("b", 0, 0), ("b", 0, 1), ("b", 1, 1), ("b", 1, 2)}


def test_unknown_watershed_and_projected_tiles(spark, tmp_path):
    root = made.write(spark, tmp_path / "a", watersheds=[("02020202", "Other", "XX", 1.0, None, made.ring(0, 0, 1, 1))])
    with pytest.raises(prepare.UnknownWatershed, match=made.HUC):
        prepare.prepare_flood_maps(spark, root, "2020-01-02", None)
    root = made.write(spark, tmp_path / "b", valley_tiles=[("b", made.HUC, 12.0, 2.0, 1.0, -1.0, 2, 3, 5070, -1.0)])
    with pytest.raises(prepare.WrongCoordinates):
        prepare.prepare_flood_maps(spark, root, "2020-01-02", None)
