"""Positions and running totals over a global order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here rows are first cut into ordered buckets by quantile bounds of the
leading sort column (a bounded list of numbers), each bucket gets its own
window, and the counts and sums of all earlier buckets (one row per bucket)
are added as offsets.  Equal leading values always share a bucket, so ties
keep their order by the following sort columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(col: str, bounds: list[float]) -> F.Column:
    """Index of the bucket holding ``col``: the number of bounds strictly below it."""
    if not bounds:
        return F.lit(0)
    return sum((F.col(col) > F.lit(b)).cast("int") for b in bounds)


def running_total(df: DataFrame, order: list[str], value: str, position: str = "position",
                  total: str = "running_total", buckets: int = 64) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and the running sum of ``value`` up to each row.

    ``order[0]`` must be numeric and non-null; the remaining columns break ties.
    """
    lead = order[0]
    probs = [i / buckets for i in range(1, buckets)]
    found = df.approxQuantile(lead, probs, 0.001) if probs else []
    bounds = sorted(set(b for b in found if b is not None))
    keyed = df.withColumn("_bucket", bucket_of(lead, bounds))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    # At most one row per bucket: a global window here orders a few dozen rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                           F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s0"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    within = keyed.select("*", F.row_number().over(w).alias("_i"), F.sum(value).over(upto).alias("_c"))
    out = within.join(F.broadcast(offsets), "_bucket")
    return out.select(*df.columns, (F.col("_n0") + F.col("_i")).alias(position),
                      (F.col("_s0") + F.col("_c")).alias(total))
