"""The normalised feature stack the flood-map enhancement reads.

Eight channels per cell: seven static layers and the low-fidelity flood map.
Each static layer is normalised with fixed global statistics (the ones the
enhancement model was fitted with), so a cell's features depend on that cell
alone and the stack is a narrow projection over a join of the layer and map
cell tables, keyed by (tile_id, row, col).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.sources.schemas import STATIC_LAYERS

# Stack order of the channels: the seven static layers, then the flood map.
FEATURE_COLUMNS = ["curve_number", "elevation", "flow_acc", "lulc", "slope", "soil_moisture", "twi", "low_fidelity"]

# Fixed normalisation statistics of the static layers (mean, standard deviation).
ELEVATION_STATS = (651.62, 935.30)
SLOPE_STATS = (1.65, 2.50)            # of the Box-Cox transformed slope
FLOW_ACC_STATS = (-101.88, 65.45)     # of the Box-Cox transformed flow accumulation
TWI_STATS = (-11.01, 36.40)
CURVE_NUMBER_STATS = (30.12, 69.88)
SOIL_MOISTURE_SCALE = 76.13

# Land-cover class codes mapped to model classes (unknown classes become 0).
LULC_CLASSES = {1: 1, 2: 2, 4: 3, 3: 4, 8: 5, 6: 6, 7: 7, 5: 8, 9: 9}

EPS = 1e-7


def boxcox_half(x: Column) -> Column:
    """Box-Cox transform with lambda 0.5: ((x + 1e-6)^0.5 - 1) / 0.5; NaN for negative input."""
    return (F.pow(x + F.lit(1e-6), F.lit(0.5)) - F.lit(1.0)) / F.lit(0.5)


def zscore(x: Column, mean: float, std: float) -> Column:
    return (x - F.lit(mean)) / F.lit(std + EPS)


def recode_lulc(x: Column) -> Column:
    """Integer land-cover class to model class; classes outside the table become 0."""
    m = F.create_map(*[F.lit(v) for kv in LULC_CLASSES.items() for v in kv])
    return F.coalesce(F.try_element_at(m, x.cast("int")), F.lit(0)).cast("double")


def normalised_layers(layer_cells: DataFrame) -> DataFrame:
    """(tile_id, row, col) and the seven normalised static channels; a null layer value counts as 0."""
    z = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in STATIC_LAYERS}
    return layer_cells.select(
        "tile_id", "row", "col",
        zscore(z["curve_number"], *CURVE_NUMBER_STATS).alias("curve_number"),
        zscore(z["elevation"], *ELEVATION_STATS).alias("elevation"),
        ((boxcox_half(z["flow_acc"]) - F.lit(FLOW_ACC_STATS[0])) / F.lit(FLOW_ACC_STATS[1] + EPS)).alias("flow_acc"),
        recode_lulc(z["lulc"]).alias("lulc"),
        ((boxcox_half(z["slope"]) - F.lit(SLOPE_STATS[0])) / F.lit(SLOPE_STATS[1] + EPS)).alias("slope"),
        (z["soil_moisture"] / F.lit(SOIL_MOISTURE_SCALE + EPS)).alias("soil_moisture"),
        zscore(z["twi"], *TWI_STATS).alias("twi"),
    )


def layer_presence(layer_cells: DataFrame) -> DataFrame:
    """Per tile: the static layers that hold no value at all (``missing``, an array of names)."""
    has = [F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in STATIC_LAYERS]
    g = layer_cells.groupBy("tile_id").agg(*has)
    missing = F.filter(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in STATIC_LAYERS]), lambda v: v.isNotNull())
    return g.select("tile_id", missing.alias("missing"))


def feature_stack(layer_cells: DataFrame, fmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stack, incomplete): the eight-channel stack of the map's tiles, and the tiles left out.

    ``fmap`` holds (tile_id, row, col, flooded).  The stack has one row per
    layer cell of the tiles the map covers; ``low_fidelity`` is 1 where the
    map floods the cell and 0 elsewhere (also where the map has no cell).
    Tiles where a static layer has no value at all get no stack and are
    listed in ``incomplete`` with the names of the missing layers.
    """
    tiles = fmap.select("tile_id").distinct()
    cells = layer_cells.join(tiles, "tile_id", "left_semi")
    presence = layer_presence(cells)
    incomplete = presence.where(F.size("missing") > 0)
    complete = presence.where(F.size("missing") == 0).select("tile_id")
    wet = fmap.where(F.col("flooded") == 1).select("tile_id", "row", "col", F.lit(1.0).alias("lf")).distinct()
    stack = (normalised_layers(cells.join(complete, "tile_id", "left_semi"))
             .join(wet.hint("merge"), ["tile_id", "row", "col"], "left")
             .withColumn("low_fidelity", F.coalesce(F.col("lf"), F.lit(0.0))).drop("lf"))
    return stack.select("tile_id", "row", "col", *FEATURE_COLUMNS[:-1], "low_fidelity"), incomplete
