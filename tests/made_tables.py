"""A folder of tiny input tables, made up for the tests, whose flood maps can be worked out by hand.

One watershed has an older tile of 2 x 3 cells and a valley tile of the same
shape that overlaps it by one column.  Cells are a degree wide.  Segment "s1"
(reach 1) and "s2" (reach 2) have a stage of a tenth of their discharge.
"""

import datetime as dt

from deluge.sources.schemas import SCHEMAS

HUC = "01010101"
DAY = dt.datetime(2020, 1, 1)


def ring(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def flow(reach, day, value, hour=0, arrived=0):
    return (f"nwm30-{reach}", DAY + dt.timedelta(days=day, hours=hour), value, HUC, DAY + dt.timedelta(days=day + arrived))


# height above drainage by column; the second branch covers the first column only
HEIGHTS = [1.0, 2.0, None]


def tables():
    hand = [("a", "0", r, c, "0" if (r, c) == (1, 1) else "s1", HEIGHTS[c]) for r in range(2) for c in range(3)]
    hand += [("a", "7", r, 0, "s2", 0.5) for r in range(2)]
    layer = (1.0, 1.0, 1.0, 1, 1.0, 1.0, 1.0, 5.0)
    return {
        "watersheds": [(HUC, "Made", "XX", 1.0, None, ring(10, 0, 20, 1.5))],
        "study_areas": [("box", "Box", 0, 0, ring(10.2, -5, 12, 5), 4326), ("box", "Box", 0, 1, ring(11.2, -5, 11.8, 1), 4326),
                        ("far", "Far", 0, 0, ring(50, 5, 51, 6), 4326), ("metres", "Metres", 0, 0, ring(0, 0, 9, 9), 5070)],
        "rating_curves": [(s, b, f, HUC, 1, float(k), 10.0 * k, None) for s, b, f in (("s1", "0", 1), ("s2", "7", 2)) for k in range(9)],
        "tiles": [("a", "1010101", 10.0, 2.0, 1.0, -1.0, 2, 3, 4326, -1.0)],
        "valley_tiles": [("b", HUC, 12.0, 2.0, 1.0, -1.0, 2, 3, 4326, -1.0)],
        "hand_cells": hand,
        "layer_cells": [("a", r, c, *layer, 1 if (r, c) == (0, 1) else 0, [1, None, 0][c]) for r in range(2) for c in range(3)],
        "valley_cells": [("b", "0", r, c, "s1", 0.2, *layer, 0, 1) for r in range(2) for c in range(3)],
        "flows": [flow(1, 0, 15.0), flow(1, 0, 15.0), flow(1, 1, 1.0), flow(1, 1, 25.0, arrived=3), flow(2, 3, 9.0), flow(1, 5, 12.0), flow(1, 5, 16.0, 3),
                  flow(2, 4, 9.0), flow(1, 2, -9999.0), flow(3, 2, 99.0)],
        "design_flows": [(HUC, 10, 1, 12.0), (HUC, 10, 1, 15.0), (HUC, 10, 1, None), (HUC, 100, 1, None), (HUC, 100, 2, 7.0), ("99999999", 10, 1, 50.0)],
        "catalog_records": [],
        "buildings": [],
        "forecasts": [],
    }


def write(spark, folder, **changed):
    for name, rows in (tables() | changed).items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
