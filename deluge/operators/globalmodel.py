"""Global-model discharge through the reach-to-river link.

The global model reports discharge per river id (``rivid``) every three
hours.  A rating-curve row links a reach (``feature_id``) of a watershed to
a river (``link_no``); snapshots take each linked river's value at the
event time exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.operators.series import pad_huc


def river_links(rating_curves: DataFrame) -> DataFrame:
    """Distinct (huc8, rivid, feature_id) links."""
    return (rating_curves.where(F.col("link_no").isNotNull())
            .select(pad_huc(F.col("huc8")).alias("huc8"), F.col("link_no").alias("rivid"), "feature_id")
            .distinct())


def global_snapshots(global_flows: DataFrame, rating_curves: DataFrame, requests: DataFrame) -> DataFrame:
    """Discharge per (huc8, event_label, feature_id) at each requested time ``t``.

    The join is an equi-join on (rivid, time); rivers without a value are absent.
    A reach linked to several rivers with values takes the largest.
    """
    req = requests.select(pad_huc(F.col("huc8")).alias("huc8"), F.col("t").alias("time")).distinct()
    links = river_links(rating_curves).join(req, "huc8")
    flows = global_flows.where(F.col("qout").isNotNull())
    j = flows.join(links, ["rivid", "time"])
    return (j.groupBy("huc8", F.date_format("time", "yyyyMMdd").alias("event_label"), "feature_id")
            .agg(F.max("qout").alias("discharge")))


def linked_series(global_flows: DataFrame, rating_curves: DataFrame, requests: DataFrame) -> DataFrame:
    """Series of the linked rivers from a day before to a day after each requested time."""
    req = requests.select(pad_huc(F.col("huc8")).alias("huc8"), "t").distinct()
    rivers = river_links(rating_curves).join(req, "huc8").select("huc8", "t", "rivid").distinct()
    j = global_flows.join(rivers, "rivid").where(
        F.col("time").between(F.col("t") - F.expr("INTERVAL 1 DAY"), F.col("t") + F.expr("INTERVAL 1 DAY")))
    return j.select("huc8", F.date_format("t", "yyyyMMdd").alias("event_label"), "rivid", "time", "qout")
