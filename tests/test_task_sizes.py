"""Tasks stay small on large tables: rows are dealt by key before they are grouped, and more rows make more tasks."""

import datetime as dt

from pyspark.sql import functions as F

from deluge.operators import series as S
from deluge.operators.rating import curve_points
from deluge.operators.upsert import apply_batches
from deluge.sources.tables import dealt

FLOWS = "location_id string, value_time timestamp_ntz, value double, huc8 string, ingest_time timestamp_ntz"
DAYS = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]


def reading_tasks(df):
    """The steps between the tables and the first exchange, from the plan of ``df``."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text[text.rindex("Exchange "):]


def made_flows(spark):
    return spark.createDataFrame([("nwm30-1", d, float(k), "01010101", a) for k, d in enumerate(DAYS) for a in DAYS[k:]], FLOWS)


def test_more_rows_make_more_tasks(spark):
    assert [dealt(spark.range(9), rows, ["id"]).rdd.getNumPartitions() for rows in (0, 9, 10_000_000, 100_000_000)] == [1, 1, 5, 41]


def test_upserted_rows_are_grouped_only_after_they_are_dealt(spark, tmp_path):
    found = apply_batches(spark, made_flows(spark), F.to_date("ingest_time"), str(tmp_path / "t"), 2)
    assert "Aggregate" not in reading_tasks(found)
    assert sorted((r.value_time, r.value, r.ingest_time) for r in found.collect()) == [(d, float(k), DAYS[-1]) for k, d in enumerate(DAYS)]


def test_only_requested_days_leave_the_reading_tasks(spark):
    flows = made_flows(spark)
    asked = spark.createDataFrame([(DAYS[1].date(),)] * 2, "day date")
    found = S.requested_days(S.model_reach_rows(flows), flows, asked, "feature_id")
    assert {r.value_time for r in found.collect()} == {DAYS[1]} and found.count() == 2


def test_curve_points_are_compared_only_after_they_are_dealt(spark):
    curves = spark.createDataFrame([("s", 1.0, 5.0), ("s", 1.0, 5.0), ("s", 2.0, None)], "hydro_id string, stage double, discharge_cms double")
    found = curve_points(curves, ["hydro_id"])
    assert [tuple(r) for r in found.collect()] == [("s", 1.0, 5.0)]
    assert "Aggregate" not in reading_tasks(found)
