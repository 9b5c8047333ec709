"""Streamflow series operators: cleaning, revisions, snapshots, reductions.

Series rows are long-format ``(location_id, value_time, value)`` with
``location_id`` either ``nwm30-<reach>`` (model, hourly) or
``usgs-<site>`` (gauge).  Rows arrive with revisions: the same location and
time may come again later with another value; the newest ``ingest_time``
wins and, at equal arrival, the larger value.

All reductions are hash aggregations with map-side partial aggregation.
The revision pick is ``max(struct(ingest_time, value, ...))`` per
``(location_id, value_time)``, a key fine enough that no single hot
watershed or gauge lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.sources.tables import dealt

LOCATION_RE = r"^(nwm30|usgs)-[0-9]+$"
MODEL_PREFIX = "nwm30-"
GAUGE_PREFIX = "usgs-"
REDUCERS = {"maximum": F.max, "minimum": F.min, "mean": F.avg}


def pad_huc(c: Column) -> Column:
    """Watershed code with lost leading zeros restored, 8 characters at least; a longer code stays whole."""
    t = F.trim(c)
    return F.lpad(t, F.greatest(F.length(t), F.lit(8)), "0")


def after_prefix(c: Column, prefix: str) -> Column:
    """Everything after a prefix of known length."""
    return F.substr(c, F.lit(len(prefix) + 1))


def within(flows: DataFrame, start, end) -> DataFrame:
    """Rows from ``start`` to ``end``, both included, as literals that the parquet scan can use; None leaves an end open."""
    if start is not None:
        flows = flows.where(F.col("value_time") >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        flows = flows.where(F.col("value_time") <= F.lit(str(end)).cast("timestamp_ntz"))
    return flows


def bad_reason(value: Column, location_id: Column) -> Column:
    """Why a raw series row is rejected, or null for a good row."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(value < 0, F.lit("negative_value"))
            .when(~F.coalesce(location_id.rlike(LOCATION_RE), F.lit(False)), F.lit("bad_location")))


def good_rows(flows: DataFrame, check_prefix: bool = True) -> DataFrame:
    """Rows with a non-null, non-negative value (and a known location form)."""
    cond = F.col("value").isNotNull() & (F.col("value") >= 0)
    if check_prefix:
        cond = cond & F.col("location_id").rlike(LOCATION_RE)
    return flows.where(cond)


def latest_revision(df: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per key: the latest ``ingest_time``, ties to the larger value.

    ``carry`` columns travel with the winning row (last tie-breakers).
    """
    carry = carry or []
    win = F.max(F.struct("ingest_time", "value", *carry)).alias("_w")
    out = df.groupBy(*keys).agg(win)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ["ingest_time", "value", *carry]])


def clean_series(flows: DataFrame, start=None, end=None) -> DataFrame:
    """Good rows, newest revision per (location_id, value_time), optionally within [start, end].

    The time filter is a range on the raw column, so it reaches the parquet scan.
    """
    rows = flows
    if start is not None:
        rows = rows.where(F.col("value_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("value_time") <= F.lit(end).cast("timestamp_ntz"))
    keys = ["location_id", "value_time"]
    return latest_revision(dealt(good_rows(rows), rows.count(), keys), keys, ["huc8"])


def with_source(df: DataFrame) -> DataFrame:
    """Split ``location_id`` into ``source`` ('nwm30' or 'usgs') and ``site_or_reach`` text."""
    return (df.withColumn("source", F.regexp_extract("location_id", r"^([a-z0-9]+)-", 1))
            .withColumn("site_or_reach", F.regexp_extract("location_id", r"^[a-z0-9]+-([0-9]+)$", 1)))


def model_reach_rows(df: DataFrame) -> DataFrame:
    """Model rows with their reach id as ``feature_id``; ids that are no number are left out."""
    return (df.where(F.col("location_id").startswith(MODEL_PREFIX))
            .withColumn("feature_id", after_prefix(F.col("location_id"), MODEL_PREFIX).try_cast("long"))
            .where(F.col("feature_id").isNotNull() & F.col("location_id").rlike(LOCATION_RE)))


def gauge_site_rows(df: DataFrame) -> DataFrame:
    """Gauge rows with their site text (leading zeros kept) as ``site``."""
    return (df.where(F.col("location_id").startswith(GAUGE_PREFIX))
            .withColumn("site", after_prefix(F.col("location_id"), GAUGE_PREFIX)))


def watershed_reaches(rating_curves: DataFrame) -> DataFrame:
    """Distinct (huc8, feature_id) reach list of the rating-curve table."""
    return rating_curves.select(pad_huc(F.col("huc8")).alias("huc8"), "feature_id").distinct()


def requested_days(rows: DataFrame, flows: DataFrame, requests: DataFrame, id_col: str) -> DataFrame:
    """Series rows of the days that ``requests`` ask for, those of one location and day together; other days never leave their task."""
    days = F.broadcast(requests.select("day").distinct())  # a row per calendar day
    rows = rows.withColumn("day", F.to_date("value_time")).join(days, "day", "left_semi")
    return dealt(rows, flows.count(), [id_col, "day"])


def point_snapshots(flows: DataFrame, requests: DataFrame, targets: DataFrame, id_col: str, rows_of) -> DataFrame:
    """Mean clean value per (huc8, event_label, feature_id) for day or instant requests.

    ``targets`` holds (huc8, event_label, kind, day, instant, <id_col>, feature_id),
    the ``requests`` with the locations of their watersheds;
    ``rows_of`` selects the series rows and gives them ``id_col``.  The join is
    an equi-join on (id, calendar day), so one day of one location is the
    largest unit of work; instants are a residual filter.
    """
    rows = requested_days(rows_of(good_rows(flows, check_prefix=False).drop("huc8")), flows, requests, id_col)
    j = (rows.join(targets, [id_col, "day"])
         .where((F.col("kind") == "date") | (F.col("value_time") == F.col("instant"))))
    keys = ["huc8", "event_label", "feature_id", "day"]
    dedup = latest_revision(j, keys + [id_col, "value_time"])
    return (dedup.groupBy(*keys).agg(F.avg("value").alias("discharge"))
            .select("huc8", "event_label", "feature_id", "discharge"))


def parsed_requests(requests: DataFrame, collapse_spaces: bool = False) -> DataFrame:
    """(huc8, request) rows with kind, day, instant and event label."""
    from deluge.functions.timetext import with_request_fields
    return with_request_fields(requests.withColumn("huc8", pad_huc(F.col("huc8"))), "request",
                               collapse_spaces)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """The request rows whose text is neither a day nor an instant."""
    return parsed_requests(requests).where(F.col("kind") == "invalid").select("huc8", "request").distinct()


def retrospective_snapshots(flows: DataFrame, rating_curves: DataFrame, requests: DataFrame) -> DataFrame:
    """One discharge per model reach for each (huc8, day or instant) request.

    Day: mean of the clean hourly values on that date.  Instant: the clean
    value at exactly that time.  Reaches of a watershed are those of its
    rating curves; reaches without data are absent.
    """
    req = (parsed_requests(requests).where(F.col("kind") != "invalid")
           .select("huc8", "event_label", "kind", "day", "instant").distinct())
    targets = req.join(watershed_reaches(rating_curves), "huc8")
    snap = point_snapshots(flows, req, targets, "feature_id", model_reach_rows)
    return snap.select("huc8", "event_label", F.lit("NWM").alias("source"), "feature_id", "discharge")


def gauge_snapshots(flows: DataFrame, gauge_links: DataFrame, requests: DataFrame,
                    sites: DataFrame | None = None) -> DataFrame:
    """One discharge per reach from gauge observations mapped through the crosswalk.

    ``sites`` optionally restricts the gauges (column ``site``); by default
    every gauge of the watershed's crosswalk rows is used.
    """
    req = (parsed_requests(requests).where(F.col("kind") != "invalid")
           .select("huc8", "event_label", "kind", "day", "instant").distinct())
    links = (gauge_links.where(F.col("feature_id").isNotNull())
             .select(pad_huc(F.col("huc8")).alias("huc8"),
                     after_prefix(F.col("location_id"), GAUGE_PREFIX).alias("site"), "feature_id")
             .distinct())
    if sites is not None:
        links = links.join(sites.select("site").distinct(), "site", "left_semi")
    targets = req.join(links, "huc8")
    # A gauge value counts once per reach even when two gauges feed the same reach.
    rows = requested_days(gauge_site_rows(good_rows(flows, check_prefix=False).drop("huc8")), flows, req, "site")
    j = (rows.join(targets, ["site", "day"])
         .where((F.col("kind") == "date") | (F.col("value_time") == F.col("instant"))))
    keys = ["huc8", "event_label", "feature_id", "day"]
    dedup = latest_revision(j, keys + ["site", "value_time"])
    snap = dedup.groupBy(*keys).agg(F.avg("value").alias("discharge"))
    return snap.select("huc8", "event_label", F.lit("USGS").alias("source"), "feature_id", "discharge")


def range_reduce_snapshots(flows: DataFrame, rating_curves: DataFrame, ranges: DataFrame) -> DataFrame:
    """One discharge per model reach over each (huc8, start, end, reducer) range.

    ``ranges`` carries start and end as timestamps and the reducer name.
    """
    bad = set(r.reducer for r in ranges.select("reducer").distinct().collect()) - set(REDUCERS)
    if bad:
        raise ValueError(f"unknown reducer(s): {sorted(bad)}; use one of {sorted(REDUCERS)}")
    rng = (ranges.withColumn("huc8", pad_huc(F.col("huc8")))
           .withColumn("event_label", F.concat_ws("_", F.date_format("start", "yyyyMMdd"),
                                                  F.date_format("end", "yyyyMMdd"), F.col("reducer"))))
    targets = rng.join(watershed_reaches(rating_curves), "huc8")
    rows = model_reach_rows(good_rows(flows, check_prefix=False)).select(
        "feature_id", "value_time", "value", "ingest_time")
    rows = dealt(rows, flows.count(), ["feature_id"])
    j = rows.join(targets, "feature_id").where(F.col("value_time").between(F.col("start"), F.col("end")))
    keys = ["huc8", "event_label", "reducer", "feature_id"]
    dedup = latest_revision(j, keys + ["value_time"])
    agg = dedup.groupBy(*keys).agg(F.max("value").alias("mx"), F.min("value").alias("mn"),
                                   F.avg("value").alias("av"))
    discharge = (F.when(F.col("reducer") == "maximum", F.col("mx"))
                 .when(F.col("reducer") == "minimum", F.col("mn")).otherwise(F.col("av")))
    return agg.select("huc8", "event_label", "feature_id", discharge.alias("discharge"))


def peak_reach(flows: DataFrame, rating_curves: DataFrame, start, end) -> DataFrame:
    """Per watershed, the model reach and time of the greatest clean value in [start, end].

    Ties go to the smallest reach id, then the earliest time.  The pick is a
    partial-aggregating ``max`` over a struct, so a busy watershed is reduced
    map-side before its single group is formed.
    """
    clean = model_reach_rows(clean_series(flows.where(F.col("location_id").startswith(MODEL_PREFIX)),
                                          start, end)).drop("huc8")
    rows = clean.join(watershed_reaches(rating_curves), "feature_id")
    best = F.max(F.struct(F.col("value"), (-F.col("feature_id")).alias("nf"),
                          (-F.unix_micros(F.col("value_time").cast("timestamp"))).alias("nt"),
                          F.col("feature_id"), F.col("value_time"))).alias("b")
    return rows.groupBy("huc8").agg(best).select(
        "huc8", F.col("b.feature_id").alias("feature_id"), F.col("b.value_time").alias("value_time"),
        F.col("b.value").alias("discharge"))


def requested_locations(reach_ids: DataFrame | None, gauge_sites: DataFrame | None) -> DataFrame:
    """(kind, id, location_id) rows for requested reaches (column ``feature_id``) and sites (``site``)."""
    parts = []
    if reach_ids is not None:
        parts.append(reach_ids.select(F.lit("reach").alias("kind"),
                                      F.col("feature_id").cast("string").alias("id")))
    if gauge_sites is not None:
        parts.append(gauge_sites.select(F.lit("gauge").alias("kind"), F.col("site").cast("string").alias("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    prefix = F.when(F.col("kind") == "reach", F.lit(MODEL_PREFIX)).otherwise(F.lit(GAUGE_PREFIX))
    return out.where(F.col("id").isNotNull()).distinct().withColumn("location_id", F.concat(prefix, F.col("id")))


def missing_ids(flows: DataFrame, reach_ids: DataFrame | None, gauge_sites: DataFrame | None,
                start, end) -> DataFrame:
    """Requested reaches and gauges without any non-null value in [start, end]."""
    req = requested_locations(reach_ids, gauge_sites)
    have = (flows.where(F.col("value").isNotNull()
                        & F.col("value_time").between(F.lit(start).cast("timestamp_ntz"),
                                                      F.lit(end).cast("timestamp_ntz")))
            .select("location_id"))
    return req.join(have, "location_id", "left_anti").select("kind", "id")


def series_for(flows: DataFrame, reach_ids: DataFrame | None, gauge_sites: DataFrame | None,
               start, end) -> DataFrame:
    """Clean series rows of the requested reaches and gauges within [start, end]."""
    req = requested_locations(reach_ids, gauge_sites).select("location_id")
    rows = flows.join(req, "location_id", "left_semi")
    return clean_series(rows, start, end).select("location_id", "value_time", "value")


def daily_statistics(flows: DataFrame) -> DataFrame:
    """Daily min, mean, max and count of every location's clean series."""
    clean = clean_series(flows)
    daily = (clean.groupBy("location_id", F.to_date("value_time").alias("day"))
             .agg(F.min("value").alias("min_value"), F.avg("value").alias("mean_value"),
                  F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n"),
                  F.min("huc8").alias("day_huc8")))
    from pyspark.sql import Window
    w = Window.partitionBy("location_id")
    return daily.select("location_id", "day", F.min("day_huc8").over(w).alias("huc8"),
                        "min_value", "mean_value", "max_value", "n")


def gauge_reach_pairs(gauge_links: DataFrame) -> DataFrame:
    """Distinct (site, feature_id) pairs of the crosswalk with a linked reach."""
    return (gauge_links.where(F.col("feature_id").isNotNull())
            .select(after_prefix(F.col("location_id"), GAUGE_PREFIX).alias("site"), "feature_id")
            .distinct())


def paired_series(flows: DataFrame, gauge_links: DataFrame, start, end) -> DataFrame:
    """Observed and simulated values at the times both exist, per linked (site, reach)."""
    clean = clean_series(flows, start, end).select("location_id", "value_time", "value")
    obs = gauge_site_rows(clean).select("site", "value_time", F.col("value").alias("obs"))
    sim = model_reach_rows(clean).select("feature_id", "value_time", F.col("value").alias("sim"))
    pairs = gauge_reach_pairs(gauge_links)
    return (obs.join(pairs, "site").join(sim, ["feature_id", "value_time"])
            .select("site", "feature_id", "value_time", "obs", "sim"))


def skill_scores(pairs: DataFrame, group: list[str]) -> DataFrame:
    """KGE (2009 form), NSE and absolute percent bias per group of (obs, sim) rows.

    One pass: sums and population moments; a score whose denominator is 0 is null.
    """
    s, o = F.col("sim"), F.col("obs")
    agg = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(s).alias("ms"), F.avg(o).alias("mo"),
        F.stddev_pop(s).alias("ss"), F.stddev_pop(o).alias("so"), F.covar_pop(s, o).alias("cov"),
        F.sum((s - o) * (s - o)).alias("sse"), F.var_pop(o).alias("vo"),
        F.sum(F.abs(s - o)).alias("sae"), F.sum(o).alias("so_sum"))
    r = F.try_divide(F.col("cov"), F.col("ss") * F.col("so"))
    beta = F.try_divide(F.col("ms"), F.col("mo"))
    gamma = F.try_divide(F.col("ss"), F.col("so"))
    kge = 1 - F.sqrt((r - 1) ** 2 + (beta - 1) ** 2 + (gamma - 1) ** 2)
    nse = 1 - F.try_divide(F.col("sse"), F.col("n") * F.col("vo"))
    bias = 100 * F.try_divide(F.col("sae"), F.col("so_sum"))
    return agg.where(F.col("n") >= 2).select(*group, "n", kge.alias("kge"), nse.alias("nse"),
                                              bias.alias("abs_pct_bias"))
