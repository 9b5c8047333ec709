"""Rating-curve operators: curve checks, nearest point, stage from discharge.

A synthetic rating curve gives, per river segment (``hydro_id``,
``branch_id``), points of stage (metres) and discharge (m³/s).  The stage
for a discharge q is read by linear interpolation between the first pair of
consecutive points (by stage) whose discharges bracket q; below the first
point the first stage is used, at or above the last point the last stage.

The bracketing search is a window ``lead`` over each segment's points
followed by an equi-join on the segment key with a range residual, so no
curve is gathered into an array and the join never pairs segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deluge.sources.tables import dealt


def curve_points(rating_curves: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (stage, discharge_cms) points with a discharge, per curve key."""
    points = rating_curves.where(F.col("discharge_cms").isNotNull()).select(*keys, "stage", "discharge_cms")
    return dealt(points, rating_curves.count(), keys, 500_000).distinct()


def stage_for_discharge(points: DataFrame, flows_q: DataFrame, keys: list[str]) -> DataFrame:
    """Interpolated stage per curve key for the discharge ``q`` given per key.

    ``points``: (keys..., stage, discharge_cms); ``flows_q``: (keys..., q, ...).
    Returns the rows of ``flows_q`` that have a curve, with ``stage`` added.
    """
    w = Window.partitionBy(*keys).orderBy("stage", "discharge_cms")
    seq = (points.withColumn("s1", F.lead("stage").over(w))
           .withColumn("d1", F.lead("discharge_cms").over(w))
           .withColumn("i", F.row_number().over(w)))
    ends = seq.groupBy(*keys).agg(
        F.min(F.struct("i", "stage", "discharge_cms")).alias("first"),
        F.max(F.struct("i", "stage", "discharge_cms")).alias("last"))
    q = flows_q.join(ends, keys)
    pairs = (seq.where(F.col("d1").isNotNull())
             .select(*keys, "i", F.col("stage").alias("s0"), F.col("discharge_cms").alias("d0"), "s1", "d1"))
    inner = (q.where((F.col("q") >= F.col("first.discharge_cms")) & (F.col("q") < F.col("last.discharge_cms")))
             .select(*keys, "q").distinct()
             .join(pairs, keys)
             .where((F.col("d0") <= F.col("q")) & (F.col("q") < F.col("d1")))
             .groupBy(*keys, "q")
             .agg(F.min(F.struct("i", "s0", "d0", "s1", "d1")).alias("p"))
             .select(*keys, "q", (F.col("p.s0") + (F.col("q") - F.col("p.d0"))
                                  * (F.col("p.s1") - F.col("p.s0")) / (F.col("p.d1") - F.col("p.d0")))
                     .alias("interp")))
    out = q.join(inner, keys + ["q"], "left")
    stage = (F.when(F.col("q") < F.col("first.discharge_cms"), F.col("first.stage"))
             .when(F.col("q") >= F.col("last.discharge_cms"), F.col("last.stage"))
             .otherwise(F.col("interp")))
    return out.withColumn("stage", stage).drop("first", "last", "interp")


def nearest_point_stage(rating_curves: DataFrame, pairs: DataFrame, q: float) -> DataFrame:
    """Stage of the point nearest to discharge ``q`` per requested (hydro_id, branch_id).

    Ties in distance go to the lowest stage; no interpolation.
    """
    rows = (rating_curves.where(F.col("discharge_cms").isNotNull())
            .join(pairs.select("hydro_id", "branch_id").distinct(), ["hydro_id", "branch_id"], "left_semi"))
    best = F.min(F.struct(F.abs(F.col("discharge_cms") - F.lit(q)).alias("dist"), F.col("stage"),
                          F.col("discharge_cms"))).alias("b")
    return rows.groupBy("hydro_id", "branch_id").agg(best).select(
        "hydro_id", "branch_id", F.col("b.stage").alias("stage"), F.col("b.discharge_cms").alias("discharge_cms"))


def curve_check(rating_curves: DataFrame) -> DataFrame:
    """Per segment: points, missing discharges, repeated rows, falls of discharge with stage."""
    keys = ["hydro_id", "branch_id"]
    counts = rating_curves.groupBy(*keys).agg(
        F.count_distinct("stage").alias("points"),
        F.count_if(F.col("discharge_cms").isNull()).alias("null_discharge"),
        F.count(F.lit(1)).alias("rows"))
    distinct_rows = rating_curves.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("drows"))
    pts = curve_points(rating_curves, keys)
    w = Window.partitionBy(*keys).orderBy("stage", "discharge_cms")
    falls = (pts.withColumn("prev", F.lag("discharge_cms").over(w))
             .groupBy(*keys).agg(F.count_if(F.col("discharge_cms") < F.col("prev")).alias("falls")))
    out = counts.join(distinct_rows, keys).join(falls, keys, "left")
    return out.select(*keys, "points", "null_discharge",
                      (F.col("rows") - F.col("drows")).alias("repeated"),
                      F.coalesce(F.col("falls"), F.lit(0)).cast("bigint").alias("falls")
                      ).withColumn("valid", (F.col("null_discharge") == 0) & (F.col("falls") == 0))


def clean_curves(rating_curves: DataFrame) -> DataFrame:
    """Rating-curve rows without repeats and without null discharges."""
    return rating_curves.where(F.col("discharge_cms").isNotNull()).distinct()
