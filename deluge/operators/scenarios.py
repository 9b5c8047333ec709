"""Flooding of cells under many water levels at once.

A cell is flooded while its segment's stage is above its height over
drainage.  Instead of a map for each event, every segment carries its stages as
a sorted array, and each cell finds by binary search where its own height lies
among them: everything above floods it.  The cells are read once, however many
events, days or forecast times there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.operators.series import pad_huc

SPANS = "array<struct<start:long,end:long>>"
BAND = 512  # rows of a tile that are mapped in one task
ROWS_PER_TASK = 250_000  # cells of all maps that a task makes, about


def first_above(levels: Column, value: Column) -> Column:
    """Position from 0 of the first of the ascending ``levels`` greater than ``value``; their number if none is."""
    def halve(bounds, _):
        low, high = bounds["low"], bounds["high"]
        middle = F.floor((low + high) / 2).cast("int")
        above = F.get(levels, middle) > value
        return F.when(low >= high, bounds).otherwise(F.struct(
            F.when(above, low).otherwise(middle + 1).alias("low"), F.when(above, middle).otherwise(high).alias("high")))

    size = F.size(levels)
    return F.aggregate(F.sequence(F.lit(1), F.length(F.bin(size))), F.struct(F.lit(0).alias("low"), size.alias("high")), halve, lambda b: b["low"])


def _cells_with(segments: DataFrame, hand_cells: DataFrame, tiles: DataFrame, how: str) -> DataFrame:
    """Cells of the tiles beside the row of their segment in ``segments`` (huc8, hydro_id, ...)."""
    cells = hand_cells.join(tiles.select("tile_id", pad_huc(F.col("huc8")).alias("huc8")), "tile_id")
    if how == "inner":
        return cells.where("hydro_id <> '0'").join(segments, ["huc8", "hydro_id"])
    # cells outside every catchment match no segment; keys of their own keep them from gathering in one task
    own = F.when(F.col("hydro_id") == "0", F.concat_ws(":", F.lit("none"), "tile_id", "row")).otherwise(F.col("hydro_id"))
    return cells.withColumn("hydro_id", own).join(segments, ["huc8", "hydro_id"], how)


def scenario_maps(hand_cells: DataFrame, tiles: DataFrame, events: DataFrame, stages: DataFrame) -> DataFrame:
    """Flood maps of many events in one pass: huc8, event_label, tile_id, row, col, flooded, depth_m.

    ``events``: (huc8, event_label), one map each; ``stages``: (huc8,
    event_label, hydro_id, stage).  A cell takes its greatest depth over its
    branches and is dry without one.
    """
    codes = tiles.select("tile_id", pad_huc(F.col("huc8")).alias("huc8"), (F.col("nrows").cast("long") * F.col("ncols")).alias("size"))
    asked = (events.groupBy("huc8").agg(F.collect_set("event_label").alias("events"))
             .join(codes.select("huc8").distinct(), "huc8", "left_semi"))
    levels = stages.where("hydro_id <> '0'").groupBy("huc8", "hydro_id").agg(
        F.array_sort(F.collect_list(F.struct("stage", "event_label"))).alias("stages"))
    mapped = codes.join(asked, "huc8", "left_semi")
    cells = _cells_with(levels, hand_cells, mapped, "left")
    start = first_above(F.col("stages.stage"), F.col("hand_m"))
    above = F.slice("stages", start + 1, F.size("stages"))
    wet = F.when(F.col("hand_m").isNotNull() & F.col("stages").isNotNull(),
                 F.transform(above, lambda s: F.struct(s["event_label"].alias("event_label"), (s["stage"] - F.col("hand_m")).alias("depth"))))
    rows = codes.join(asked, "huc8").agg(F.sum(F.col("size") * F.size("events"))).first()[0] or 0
    # cells are dealt by tile before they are repeated for each event, so that maps can be written from where they are
    place = ["huc8", "tile_id", "band"]
    found = (cells.select("huc8", "tile_id", F.floor(F.col("row") / BAND).alias("band"), "row", "col", wet.alias("wet"))
             .repartition(int(rows // ROWS_PER_TASK) + 1, *place).groupBy(*place, "row", "col").agg(F.flatten(F.collect_list("wet")).alias("wet")))
    rows = found.join(F.broadcast(asked), "huc8").select("huc8", F.explode("events").alias("event_label"), "tile_id", "row", "col", "wet")
    depth = F.array_max(F.transform(F.filter("wet", lambda w: w["event_label"] == F.col("event_label")), lambda w: w["depth"]))
    return (rows.withColumn("depth_m", depth)
            .select("huc8", "event_label", "tile_id", "row", "col", F.col("depth_m").isNotNull().cast("int").alias("flooded"), "depth_m"))


def _runs(ticks: Column) -> Column:
    """Unbroken runs of ascending whole numbers as (start, end)."""
    starts = F.filter(ticks, lambda t, i: (i == 0) | (F.get(ticks, i - 1) != t - 1))
    ends = F.filter(ticks, lambda t, i: (i == F.size(ticks) - 1) | (F.get(ticks, i + 1) != t + 1))
    return F.zip_with(starts, ends, lambda s, e: F.struct(s.cast("long").alias("start"), e.cast("long").alias("end")))


def _merged(spans: Column) -> Column:
    """Sorted spans with those joined that overlap or follow each other without a gap."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(last["end"] + 1 >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.slice(spans, 2, F.size(spans)), F.slice(spans, 1, 1).cast(SPANS), lambda done, s: add(done, s).cast(SPANS))


def wet_spells(hand_cells: DataFrame, tiles: DataFrame, stages: DataFrame) -> DataFrame:
    """When each cell was under water: huc8, tile_id, row, col, ticks, first, last, longest, depth_m.

    ``stages``: (huc8, hydro_id, tick, stage), where ``tick`` numbers the times
    (days or hours) without gaps; a missing tick is dry.  Each segment is
    given, for each level it reached, the runs of ticks at or above it.  A
    cell takes the runs of the first level above its height and joins those of
    its branches.  Cells that stay dry are absent.
    """
    highest = stages.where("stage is not null").groupBy("huc8", "hydro_id", "tick").agg(F.max("stage").alias("stage"))
    series = highest.groupBy("huc8", "hydro_id").agg(
        F.array_sort(F.collect_list(F.struct("tick", "stage"))).alias("series"))
    reached = lambda level: F.transform(F.filter("series", lambda s: s["stage"] >= level), lambda s: s["tick"])
    segments = (series.withColumn("levels", F.array_sort(F.array_distinct(F.col("series.stage"))))
                .select("huc8", "hydro_id", "levels", F.transform("levels", lambda level: _runs(reached(level))).alias("runs")))
    cells = _cells_with(segments, hand_cells, tiles, "inner").where(F.col("hand_m") < F.element_at("levels", -1))
    wet = cells.select("huc8", "tile_id", "row", "col", F.get("runs", first_above(F.col("levels"), F.col("hand_m"))).alias("runs"),
                       (F.element_at("levels", -1) - F.col("hand_m")).alias("depth"))
    found = wet.groupBy("huc8", "tile_id", "row", "col").agg(
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("spans"), F.count("*").alias("branches"), F.max("depth").alias("depth_m"))
    found = found.withColumn("spans", F.when(F.col("branches") == 1, F.col("spans")).otherwise(_merged(F.col("spans"))))
    lengths = F.transform("spans", lambda s: s["end"] - s["start"] + 1)
    return found.select("huc8", "tile_id", "row", "col", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n).alias("ticks"),
                        F.element_at("spans", 1)["start"].alias("first"), F.element_at("spans", -1)["end"].alias("last"),
                        F.array_max(lengths).alias("longest"), "depth_m")


def block_maxima(daily: DataFrame) -> DataFrame:
    """Maxima over blocks of 1, 2, 4, ... days: feature_id, level, block, value.

    ``daily``: (feature_id, day number, value).  There are twice as many blocks as days, and any range of days is made up of a
    few of them (``range_blocks``), so overlapping ranges share their work.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    return (daily.select("feature_id", "day", "value", level.alias("level"))
            .groupBy("feature_id", "level", F.expr("shiftright(day, level)").alias("block")).agg(F.max("value").alias("value")))


LEVELS = 12  # blocks of up to 2048 days; longer ranges take several of the largest


def range_blocks(ranges: DataFrame) -> DataFrame:
    """The blocks that make up each range of day numbers ``first`` to ``last``: the range's columns, level and block."""
    rows = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    low = F.expr("shiftright(first + shiftleft(1, level) - 1, level)")
    high = F.expr("shiftright(last + 1, level)")
    rows = rows.withColumns({"low": low, "high": high}).where("low < high")
    largest = F.col("level") == LEVELS - 1
    ends = F.array_compact(F.array(F.when(F.col("low") % 2 != 0, F.col("low")), F.when(F.col("high") % 2 != 0, F.col("high") - 1)))
    return rows.withColumn("block", F.explode(F.when(largest, F.sequence(F.col("low"), F.col("high") - 1)).otherwise(ends))).drop("low", "high")
