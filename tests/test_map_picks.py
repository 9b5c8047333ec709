"""The stored-map pick per request, and the evaluation inputs of benchmark records, against brute force."""

from pyspark.sql import functions as F

from deluge.plans import maps


def test_newest_map_follows_pick_rule(spark, small):
    req = [("07010205", "2016-10-08"), ("07010205", "2016-10-08 15:00:00"), ("7010205", "2016-10-09"),
           ("07010205", "not a time")]
    got = {(r.huc8, r.request): r.map_name for r in maps.newest_map(spark, small, req).collect()}
    stored = maps.stored_maps(spark, small).collect()
    names = sorted(r.map_name for r in stored if r.huc8 == "07010205")
    # The store is shared and may hold maps of earlier runs: a day takes the first stored name of that day.
    day = [n for n in names if n.startswith("NWM_20161008")]
    assert got[("07010205", "2016-10-08")] == day[0]
    assert got[("07010205", "2016-10-08 15:00:00")] == "NWM_20161008150000_07010205_inundation"
    next_day = [n for n in names if n.startswith("NWM_20161009")]
    assert "NWM_20161009_07010205_inundation" in next_day
    assert got[("07010205", "2016-10-09")] == next_day[0]
    assert ("07010205", "not a time") not in got


def test_evaluation_inputs_per_watershed_and_mosaic(spark, small):
    per = maps.evaluation_inputs(spark, small, mosaic=False)
    mos = maps.evaluation_inputs(spark, small, mosaic=True)
    tiles = {r.tile_id: r for r in spark.read.parquet(small + "/tiles.parquet", small + "/valley_tiles.parquet").collect()}
    cells = {}
    for r in per.where(F.col("flooded").isNotNull()).collect():
        cells.setdefault((r.file_name, r.event_label), []).append(r)
    want = {}
    for key, rows in cells.items():
        ox = min(tiles[r.tile_id].x0 for r in rows)
        oy = max(tiles[r.tile_id].y0 for r in rows)
        for r in rows:
            t = tiles[r.tile_id]
            ix = round((t.x0 - ox) / t.dx) + r.col
            iy = round((t.y0 - oy) / t.dy) + r.row
            k = (*key, ix, iy)
            if k not in want or r.tile_id < want[k][1]:
                want[k] = (r.flooded, r.tile_id)
    got = {(r.file_name, r.event_label, r.ix, r.iy): (r.flooded, r.source_tile) for r in mos.collect()}
    assert got == want
    assert len(got) > 0
