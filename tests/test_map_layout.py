"""Maps of many events don't move every cell for every event between tasks, and still count and merge right."""

from deluge.operators import raster as G
from deluge.sources.tables import append_missing

TILE = "tile_id string, huc8 string, x0 double, y0 double, dx double, dy double, nrows int, ncols int"
MAP = "huc8 string, event_label string, tile_id string, row int, col int, flooded int"


def plan(df):
    """The executed plan as text, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_stay_in_place_once_repeated_for_each_event(spark):
    tiles = spark.createDataFrame([("t", "01010101", 0.0, 0.0, 1.0, -1.0, 1, 2)], TILE)
    hand = spark.createDataFrame([("t", "0", 0, 0, "s", 1.0), ("t", "0", 0, 1, "s", 3.0)],
                                 "tile_id string, branch_id string, row int, col int, hydro_id string, hand_m double")
    stages = spark.createDataFrame([("01010101", "a", "s", 2.0), ("01010101", "b", "s", 5.0)], "huc8 string, event_label string, hydro_id string, stage double")
    found = G.inundate(hand, tiles, stages.select("huc8", "event_label"), stages)
    assert {(r.event_label, r.col, r.flooded, r.depth_m) for r in found.collect()} == {("a", 0, 1, 1.0), ("a", 1, 0, None), ("b", 0, 1, 4.0), ("b", 1, 1, 2.0)}
    text = plan(found)
    assert "Exchange hashpartitioning" not in text[:text.index("Generate explode(events")]


def test_rows_dealt_already_are_written_where_they_are(spark, tmp_path):
    rows = spark.range(40, numPartitions=4).selectExpr("'a' AS key", "id")
    assert append_missing(spark, rows, str(tmp_path / "t"), ["key"], ["key"], gather=False).count() == 40
    assert len(list((tmp_path / "t" / "key=a").glob("*.parquet"))) == 4


def test_packed_comparison_counts_each_benchmark_row(spark):
    cells = [(0, 1, 1), (63, 0, 1), (64, 1, 0), (130, 0, 0), (131, 1, None)]  # column, flooded, benchmark
    fmap = spark.createDataFrame([("h", e, "t", 0, c, f) for e in "ab" for c, f, _ in cells], MAP)
    bench = spark.createDataFrame([("t", 0, c, b, 0) for c, _, b in [*cells, cells[0]]], "tile_id string, row int, col int, benchmark int, water int")
    found = G.evaluate(fmap, bench, ["event_label"])
    assert {(r.event_label, r.tp, r.fp, r.fn, r.tn) for r in found.collect()} == {("a", 2, 1, 1, 1), ("b", 2, 1, 1, 1)}
    assert "bit_or" in plan(found)


def test_mosaic_brings_only_overlapping_cells_together(spark):
    tiles = spark.createDataFrame([("t1", "h", 0.0, 0.0, 1.0, -1.0, 1, 3), ("t2", "h", 2.0, 0.0, 1.0, -1.0, 1, 3)], TILE)
    fmap = spark.createDataFrame([("h", "e", t, 0, c, f) for t, f in (("t1", 1), ("t2", 0)) for c in range(3)], MAP)
    found = G.mosaic_first(fmap, tiles, ["huc8"])
    assert sorted((r.ix, r.iy, r.flooded, r.source_tile) for r in found.collect()) == [
        (0, 0, 1, "t1"), (1, 0, 1, "t1"), (2, 0, 1, "t1"), (3, 0, 0, "t2"), (4, 0, 0, "t2")]
    assert "Union" in plan(found)
