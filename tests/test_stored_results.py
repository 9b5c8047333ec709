"""Jobs that store their results, asked again with other parameters."""

from deluge.plans import streamflow


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_gauge_snapshots_of_one_site_then_all(spark, small):
    every = rows(streamflow.gauge_snapshots(spark, small, write=False))
    links = spark.read.parquet(f"{small}/gauge_links.parquet").where("feature_id is not null").orderBy("location_id")
    sites = [links.first().location_id.removeprefix("usgs-")]
    one = rows(streamflow.gauge_snapshots(spark, small, sites=sites, write=False))
    assert one != every
    for chosen, want in ((sites, one), (None, every), (sites, one)):
        assert rows(streamflow.gauge_snapshots(spark, small, sites=chosen)) == want


def test_global_snapshots_at_two_times_of_a_day(spark, small):
    codes = [r.huc8 for r in spark.read.parquet(f"{small}/watersheds.parquet").collect()]
    for time in ("2016-10-08 12:00:00", "2016-10-08 15:00:00"):
        asked = [(c, time) for c in codes]
        assert rows(streamflow.global_model_snapshots(spark, small, asked)) == rows(streamflow.global_model_snapshots(spark, small, asked, write=False))


def test_ranges_that_differ_in_their_hours(spark, small):
    codes = [r.huc8 for r in spark.read.parquet(f"{small}/watersheds.parquet").collect()]
    for hour in ("06", "18"):
        asked = [(c, "2016-10-08 00:00:00", f"2016-10-08 {hour}:00:00", "mean") for c in codes]
        want = streamflow.range_reduce_snapshots(spark, small, asked, write=False).select("huc8", "event_label", "feature_id", "discharge")
        got = rows(streamflow.range_reduce_snapshots(spark, small, asked))
        assert got == rows(want) and got


def test_times_swapped_between_watersheds(spark, small):
    a, b = [r.huc8 for r in spark.read.parquet(f"{small}/global_flows.parquet").join(
        spark.read.parquet(f"{small}/rating_curves.parquet").withColumnRenamed("link_no", "rivid"), "rivid").select("huc8").distinct().limit(2).collect()]
    for x, y in ((a, b), (b, a)):
        times = [(x, "2016-10-08 12:00:00"), (y, "2016-10-08 15:00:00")]
        assert rows(streamflow.global_model_snapshots(spark, small, times)) == rows(streamflow.global_model_snapshots(spark, small, times, write=False))
        ranges = [(x, "2016-10-08 00:00:00", "2016-10-08 06:00:00", "mean"), (y, "2016-10-08 00:00:00", "2016-10-08 18:00:00", "mean")]
        want = streamflow.range_reduce_snapshots(spark, small, ranges, write=False).select("huc8", "event_label", "feature_id", "discharge")
        assert rows(streamflow.range_reduce_snapshots(spark, small, ranges)) == rows(want)


def test_bad_model_ids_are_skipped(spark, small):
    from deluge.operators.series import model_reach_rows
    made_up = spark.createDataFrame([("nwm30-abc",), ("nwm30-99999999999999999999",), ("nwm30-7",)], "location_id string")
    assert [r.feature_id for r in model_reach_rows(made_up).collect()] == [7]


def test_time_bounds_reach_the_scan(spark, small, capsys):
    streamflow.retrospective_snapshots(spark, small, [("07010205", "2016-10-08")], write=False).explain()
    assert "GreaterThanOrEqual(value_time" in capsys.readouterr().out
