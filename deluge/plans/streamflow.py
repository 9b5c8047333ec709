"""Streamflow jobs: series ingestion, discharge snapshots, hydrographs, skill.

Snapshots are the flood model's input: one discharge per river reach for
one watershed and one event.  Jobs compute them for every requested
(watershed, event) in one plan, write one snapshot per source, event and
watershed (``partitionBy``), and skip snapshots that are already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import series as S
from deluge.plans.common import (CLEAN_FLOWS_SQL, DEFAULT_END, DEFAULT_EVENT_TEXTS, DEFAULT_START,
                                 RECORD_END, RECORD_START, digest, report, requests_for, requests_sql, table,
                                 watershed_codes, with_each)
from deluge.session import output_dir
from deluge.sources.tables import append_missing, dealt, overwrite, read_table, require_columns

SNAPSHOT_COLUMNS = ["huc8", "event_label", "source", "feature_id", "discharge"]


def _default_requests(spark, root, requests):
    if requests is None:
        return requests_for(watershed_codes(spark, root), DEFAULT_EVENT_TEXTS)
    if isinstance(requests, list):
        return spark.createDataFrame(requests, "huc8 string, request string")
    return requests


def _write_snapshots(spark, root, snaps: DataFrame, name: str, requested: DataFrame) -> DataFrame:
    """Store snapshots one folder per (source, huc8, event) and return those requested."""
    path = output_dir(spark, root, "snapshots", name)
    stored = append_missing(spark, snaps, path, ["source", "huc8", "event_label"],
                            ["source", "huc8", "event_label"])
    return stored.join(requested, ["huc8", "event_label"], "left_semi").select(*snaps.columns)


def requested_flows(flows: DataFrame, requests: DataFrame) -> DataFrame:
    """Flow rows of the days between the first and the last request, so that the scan skips the rest of the record."""
    days = S.parsed_requests(requests).where("kind <> 'invalid'").agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    if days.a is None:
        return flows.limit(0)
    return S.within(flows, f"{days.a} 00:00:00", f"{days.b} 23:59:59.999999")


def retrospective_snapshots(spark: SparkSession, root: str, requests=None, write: bool = True) -> DataFrame:
    """Model discharge per reach for each (watershed, day or instant) request.

    Invalid request texts are reported and skipped.
    """
    req = _default_requests(spark, root, requests)
    report("invalid requests", S.invalid_requests(req))
    snaps = S.retrospective_snapshots(requested_flows(table(spark, root, "flows"), req), table(spark, root, "rating_curves"), req)
    if not write:
        return snaps
    asked = S.parsed_requests(req).where("kind <> 'invalid'").select("huc8", "event_label").distinct()
    return _write_snapshots(spark, root, snaps, "retrospective", asked)


RETROSPECTIVE_SNAPSHOTS_SQL = "WITH " + CLEAN_FLOWS_SQL + "," + requests_sql(DEFAULT_EVENT_TEXTS) + """,
reaches AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, feature_id FROM rating_curves),
model AS (SELECT CAST(substr(location_id, 7) AS BIGINT) AS feature_id, value_time, value FROM clean
          WHERE location_id LIKE 'nwm30-%')
SELECT q.huc8, q.event_label, 'NWM' AS source, r.feature_id, avg(m.value) AS discharge
FROM req_ok q JOIN reaches r ON r.huc8 = q.huc8
JOIN model m ON m.feature_id = r.feature_id
 AND ((q.kind = 'date' AND CAST(m.value_time AS DATE) = q.day) OR (q.kind = 'datetime' AND m.value_time = q.instant))
GROUP BY ALL
"""


# Ranges used when none are given: the three days of the October 2016 event, each reducer.
DEFAULT_RANGES = [("2016-10-07 00:00:00", "2016-10-09 23:00:00", "maximum"),
                  ("2016-10-07 00:00:00", "2016-10-09 23:00:00", "mean"),
                  ("2016-10-01 00:00:00", "2016-10-15 23:00:00", "minimum")]


def range_reduce_snapshots(spark: SparkSession, root: str, ranges=None, write: bool = True) -> DataFrame:
    """Model discharge per reach reduced over each (watershed, start, end, reducer) range."""
    if ranges is None:
        ranges = with_each(watershed_codes(spark, root), DEFAULT_RANGES, ["start", "end", "reducer"])
    elif isinstance(ranges, list):
        ranges = spark.createDataFrame(ranges, "huc8 string, start string, end string, reducer string")
    ranges = (ranges.withColumn("start", F.col("start").cast("timestamp_ntz"))
              .withColumn("end", F.col("end").cast("timestamp_ntz")))
    ends = ranges.agg(F.min("start").alias("a"), F.max("end").alias("b")).first()
    snaps = S.range_reduce_snapshots(S.within(table(spark, root, "flows"), ends.a, ends.b), table(spark, root, "rating_curves"), ranges)
    if not write:
        return snaps
    snaps = snaps.select("huc8", "event_label", F.lit("NWM").alias("source"), "feature_id", "discharge")
    asked = (ranges.select(S.pad_huc(F.col("huc8")).alias("huc8"),
                           F.concat_ws("_", F.date_format("start", "yyyyMMdd"), F.date_format("end", "yyyyMMdd"),
                                       F.col("reducer")).alias("event_label")).distinct())
    # a label names days only, so ranges that differ in their hours, or swap them between watersheds, are stored apart
    out = _write_snapshots(spark, root, snaps, f"range-{digest(ranges.select('huc8', 'start', 'end', 'reducer'))}", asked)
    return out.select("huc8", "event_label", "feature_id", "discharge")


RANGE_REDUCE_SNAPSHOTS_SQL = "WITH " + CLEAN_FLOWS_SQL + """,
rng AS (SELECT * FROM (VALUES """ + ", ".join(f"(TIMESTAMP '{a}', TIMESTAMP '{b}', '{r}')" for a, b, r in DEFAULT_RANGES) + """) t(s, e, reducer)),
reaches AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, feature_id FROM rating_curves),
model AS (SELECT CAST(substr(location_id, 7) AS BIGINT) AS feature_id, value_time, value FROM clean
          WHERE location_id LIKE 'nwm30-%')
SELECT r.huc8, strftime(g.s, '%Y%m%d') || '_' || strftime(g.e, '%Y%m%d') || '_' || g.reducer AS event_label,
       r.feature_id,
       CASE g.reducer WHEN 'maximum' THEN max(m.value) WHEN 'minimum' THEN min(m.value) ELSE avg(m.value) END AS discharge
FROM reaches r JOIN (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8 FROM watersheds) w ON w.huc8 = r.huc8
CROSS JOIN rng g
JOIN model m ON m.feature_id = r.feature_id AND m.value_time BETWEEN g.s AND g.e
GROUP BY r.huc8, g.s, g.e, g.reducer, r.feature_id
"""


def gauge_snapshots(spark: SparkSession, root: str, requests=None, sites=None, write: bool = True) -> DataFrame:
    """Gauge discharge per reach, through the gauge-to-reach crosswalk, for each request.

    Requested gauges without data in the requested days are reported.
    """
    req = _default_requests(spark, root, requests)
    flows, links = table(spark, root, "flows"), table(spark, root, "gauge_links")
    if isinstance(sites, list):
        sites = spark.createDataFrame([(s,) for s in sites], "site string")
    snaps = S.gauge_snapshots(requested_flows(flows, req), links, req, sites)
    asked_sites = sites if sites is not None else S.gauge_reach_pairs(links).select("site").distinct()
    days = S.parsed_requests(req).where("kind <> 'invalid'").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    first = days.first()
    if first is not None and first.a is not None:
        report("gauges without data", S.missing_ids(flows, None, asked_sites, f"{first.a} 00:00:00",
                                                     f"{first.b} 23:59:59"))
    if not write:
        return snaps
    asked = S.parsed_requests(req).where("kind <> 'invalid'").select("huc8", "event_label").distinct()
    return _write_snapshots(spark, root, snaps, "gauge" if sites is None else f"gauge-{digest(sites.select('site'))}", asked)


GAUGE_SNAPSHOTS_SQL = "WITH " + CLEAN_FLOWS_SQL + "," + requests_sql(DEFAULT_EVENT_TEXTS) + """,
links AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, substr(location_id, 6) AS site, feature_id
          FROM gauge_links WHERE feature_id IS NOT NULL),
obs AS (SELECT substr(location_id, 6) AS site, value_time, value FROM clean WHERE location_id LIKE 'usgs-%')
SELECT q.huc8, q.event_label, 'USGS' AS source, l.feature_id, avg(o.value) AS discharge
FROM req_ok q JOIN links l ON l.huc8 = q.huc8
JOIN obs o ON o.site = l.site
 AND ((q.kind = 'date' AND CAST(o.value_time AS DATE) = q.day) OR (q.kind = 'datetime' AND o.value_time = q.instant))
GROUP BY ALL
"""


def peak_reach(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per watershed, the reach and time of the highest model discharge in [start, end]."""
    return S.peak_reach(table(spark, root, "flows"), table(spark, root, "rating_curves"), start, end)


PEAK_REACH_SQL = "WITH " + CLEAN_FLOWS_SQL + f""",
reaches AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, feature_id FROM rating_curves),
model AS (SELECT CAST(substr(location_id, 7) AS BIGINT) AS feature_id, value_time, value FROM clean
          WHERE location_id LIKE 'nwm30-%' AND value_time BETWEEN TIMESTAMP '{DEFAULT_START}' AND TIMESTAMP '{DEFAULT_END}'),
ranked AS (SELECT r.huc8, m.feature_id, m.value_time, m.value AS discharge,
  row_number() OVER (PARTITION BY r.huc8 ORDER BY m.value DESC, m.feature_id, m.value_time) AS rn
  FROM model m JOIN reaches r ON r.feature_id = m.feature_id)
SELECT huc8, feature_id, value_time, discharge FROM ranked WHERE rn = 1
"""


def _default_ids(spark, root, reach_ids, gauge_sites):
    links = table(spark, root, "gauge_links")
    if reach_ids is None:
        reach_ids = links.where(F.col("feature_id").isNotNull()).select("feature_id")
    elif isinstance(reach_ids, list):
        reach_ids = spark.createDataFrame([(int(r),) for r in reach_ids], "feature_id long")
    if gauge_sites is None:
        gauge_sites = links.select(F.substring("location_id", 6, 40).alias("site"))
    elif isinstance(gauge_sites, list):
        gauge_sites = spark.createDataFrame([(str(g),) for g in gauge_sites], "site string")
    return reach_ids, gauge_sites


def missing_ids(spark: SparkSession, root: str, reach_ids=None, gauge_sites=None,
                start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Requested reaches and gauges with no streamflow value in [start, end].

    By default every reach and gauge of the crosswalk is requested.
    """
    r, g = _default_ids(spark, root, reach_ids, gauge_sites)
    return S.missing_ids(table(spark, root, "flows"), r, g, start, end)


MISSING_IDS_SQL = f"""
WITH req AS (
  SELECT DISTINCT 'reach' AS kind, CAST(feature_id AS VARCHAR) AS id, 'nwm30-' || CAST(feature_id AS VARCHAR) AS loc
  FROM gauge_links WHERE feature_id IS NOT NULL
  UNION
  SELECT DISTINCT 'gauge', substr(location_id, 6), 'usgs-' || substr(location_id, 6) FROM gauge_links
)
SELECT kind, id FROM req WHERE loc NOT IN (
  SELECT location_id FROM flows WHERE value IS NOT NULL
  AND value_time BETWEEN TIMESTAMP '{DEFAULT_START}' AND TIMESTAMP '{DEFAULT_END}')
"""


def hydrograph_series(spark: SparkSession, root: str, reach_ids=None, gauge_sites=None,
                      start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Clean series of the requested reaches and gauges in [start, end]; ids without data are reported."""
    r, g = _default_ids(spark, root, reach_ids, gauge_sites)
    flows = table(spark, root, "flows")
    report("ids without data", S.missing_ids(flows, r, g, start, end))
    return S.series_for(flows, r, g, start, end)


HYDROGRAPH_SERIES_SQL = "WITH " + CLEAN_FLOWS_SQL + f""",
req AS (
  SELECT DISTINCT 'nwm30-' || CAST(feature_id AS VARCHAR) AS loc FROM gauge_links WHERE feature_id IS NOT NULL
  UNION SELECT DISTINCT location_id FROM gauge_links
)
SELECT location_id, value_time, value FROM clean
WHERE location_id IN (SELECT loc FROM req)
  AND value_time BETWEEN TIMESTAMP '{DEFAULT_START}' AND TIMESTAMP '{DEFAULT_END}'
"""


# The moment after which no data can exist, fixed so that results repeat.
DEFAULT_NOW = "2016-10-09 16:30:00"


def event_window(spark: SparkSession, root: str, requests=None, now: str = DEFAULT_NOW) -> DataFrame:
    """The fetch window around each request and how many series rows of its watershed fall in it.

    Days widen by a day either side, instants by an hour; the end never
    passes ``now``.  The request list is bounded by what the caller asks
    for, so it is broadcast to the scan of the series.
    """
    from deluge.functions.timetext import day_start
    req = _default_requests(spark, root, requests).select(S.pad_huc(F.col("huc8")).alias("huc8"), "request").distinct()
    p = S.parsed_requests(req, collapse_spaces=True)
    nowc = F.lit(now).cast("timestamp_ntz")
    start = (F.when(F.col("kind") == "date", day_start(F.date_sub("day", 1)))
             .when(F.col("kind") == "datetime", F.col("instant") - F.expr("INTERVAL 1 HOUR")))
    end = (F.when(F.col("kind") == "date", day_start(F.date_add("day", 1)))
           .when(F.col("kind") == "datetime", F.col("instant") + F.expr("INTERVAL 1 HOUR")))
    win = p.select("huc8", "request", "kind", start.alias("window_start"),
                   F.least(end, nowc).alias("window_end"))
    flows = table(spark, root, "flows").select(S.pad_huc(F.col("huc8")).alias("huc8"), "value_time")
    # Pre-aggregate the series to (watershed, time) counts before matching windows.
    per_time = flows.groupBy("huc8", "value_time").agg(F.count(F.lit(1)).alias("c"))
    hits = (per_time.join(win.where(F.col("window_start").isNotNull()), "huc8")
            .where(F.col("value_time").between(F.col("window_start"), F.col("window_end")))
            .groupBy("huc8", "request").agg(F.sum("c").alias("rows")))
    return (win.join(hits, ["huc8", "request"], "left")
            .select("huc8", "request", "kind", "window_start", "window_end",
                    F.when(F.col("kind") == "invalid", F.lit(None).cast("bigint"))
                    .otherwise(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")).alias("rows")))


def _event_window_sql():
    vals = ", ".join("('" + t + "')" for t in DEFAULT_EVENT_TEXTS)
    return f"""
WITH req AS (
  SELECT DISTINCT lpad(trim(w.huc8), 8, '0') AS huc8, t.request,
         regexp_replace(replace(trim(t.request), '/', '-'), '\\s+', ' ', 'g') AS r
  FROM watersheds w, (VALUES {vals}) t(request)
), k AS (
  SELECT huc8, request,
    CASE WHEN regexp_matches(r, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND try_strptime(r, '%Y-%m-%d') IS NOT NULL THEN 'date'
         WHEN regexp_matches(r, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') AND try_strptime(r, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'datetime'
         ELSE 'invalid' END AS kind, r FROM req
), w AS (
  SELECT huc8, request, kind,
    CASE kind WHEN 'date' THEN CAST(try_strptime(r, '%Y-%m-%d') AS TIMESTAMP) - INTERVAL 1 DAY
              WHEN 'datetime' THEN try_strptime(r, '%Y-%m-%d %H:%M:%S') - INTERVAL 1 HOUR END AS window_start,
    least(CASE kind WHEN 'date' THEN CAST(try_strptime(r, '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 1 DAY
              WHEN 'datetime' THEN try_strptime(r, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 HOUR END,
          TIMESTAMP '{DEFAULT_NOW}') AS window_end
  FROM k
)
SELECT w.huc8, w.request, w.kind, w.window_start, w.window_end,
  CASE WHEN w.kind = 'invalid' THEN NULL ELSE
   (SELECT count(*) FROM flows f WHERE lpad(trim(f.huc8), 8, '0') = w.huc8
      AND f.value_time BETWEEN w.window_start AND w.window_end) END AS rows
FROM w
"""


EVENT_WINDOW_SQL = _event_window_sql()


def reach_daily_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, mean and max of every location's clean streamflow over the whole record."""
    return S.daily_statistics(table(spark, root, "flows"))


REACH_DAILY_STATISTICS_SQL = "WITH " + CLEAN_FLOWS_SQL + """
SELECT location_id, CAST(value_time AS DATE) AS day, min(min(huc8)) OVER (PARTITION BY location_id) AS huc8,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value, count(*) AS n
FROM clean GROUP BY location_id, CAST(value_time AS DATE)
"""


def paired_series(spark: SparkSession, root: str, start: str = RECORD_START, end: str = RECORD_END) -> DataFrame:
    """Observed and simulated values side by side for every linked gauge and reach."""
    return S.paired_series(table(spark, root, "flows"), table(spark, root, "gauge_links"), start, end)


PAIRED_SERIES_SQL = "WITH " + CLEAN_FLOWS_SQL + f""",
pairs AS (SELECT DISTINCT substr(location_id, 6) AS site, feature_id FROM gauge_links WHERE feature_id IS NOT NULL),
c AS (SELECT * FROM clean WHERE value_time BETWEEN TIMESTAMP '{RECORD_START}' AND TIMESTAMP '{RECORD_END}')
SELECT p.site, p.feature_id, o.value_time, o.value AS obs, s.value AS sim
FROM pairs p JOIN c o ON o.location_id = 'usgs-' || p.site
JOIN c s ON s.location_id = 'nwm30-' || CAST(p.feature_id AS VARCHAR) AND s.value_time = o.value_time
"""


def skill_report(spark: SparkSession, root: str, start: str = RECORD_START, end: str = RECORD_END) -> DataFrame:
    """KGE, NSE and absolute percent bias of each linked gauge against its reach."""
    pairs = S.paired_series(table(spark, root, "flows"), table(spark, root, "gauge_links"), start, end)
    return S.skill_scores(pairs, ["site", "feature_id"])


SKILL_REPORT_SQL = "WITH p AS (" + PAIRED_SERIES_SQL.replace("WITH ", "WITH ", 1) + """),
m AS (SELECT site, feature_id, count(*) AS n, avg(sim) ms, avg(obs) mo, stddev_pop(sim) ss, stddev_pop(obs) so,
        covar_pop(sim, obs) cv, sum((sim - obs) * (sim - obs)) sse, sum(abs(sim - obs)) sae, sum(obs) sob
      FROM p GROUP BY ALL),
d AS (SELECT m.*, p2.sst FROM m JOIN (SELECT p.site, p.feature_id, sum((p.obs - m.mo) * (p.obs - m.mo)) sst
      FROM p JOIN m USING (site, feature_id) GROUP BY ALL) p2 USING (site, feature_id)),
s AS (SELECT *, CASE WHEN ss * so = 0 THEN NULL ELSE cv / (ss * so) END AS r,
        CASE WHEN mo = 0 THEN NULL ELSE ms / mo END AS beta, CASE WHEN so = 0 THEN NULL ELSE ss / so END AS gamma FROM d)
SELECT site, feature_id, n,
  1 - sqrt((r - 1) ^ 2 + (beta - 1) ^ 2 + (gamma - 1) ^ 2) AS kge,
  CASE WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS nse,
  CASE WHEN sob = 0 THEN NULL ELSE 100 * sae / sob END AS abs_pct_bias
FROM s WHERE n >= 2
"""


def ingest_flows(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Clean series table: schema checked, bad rows quarantined, newest revision per key.

    Written partitioned by watershed; a rerun overwrites with the same table.
    """
    flows = read_table(spark, root, "flows", validate=True)
    reason = S.bad_reason(F.col("value"), F.col("location_id"))
    tagged = flows.withColumn("reason", reason)
    keys = ["location_id", "value_time"]
    clean = S.latest_revision(dealt(tagged.where(F.col("reason").isNull()), flows.count(), keys), keys, ["huc8"])
    out = S.with_source(clean).select("location_id", "source", "site_or_reach", "value_time", "value", "huc8",
                                      "ingest_time")
    if not write:
        return out
    overwrite(spark, tagged.where(F.col("reason").isNotNull()), output_dir(spark, root, "quarantine", "flows"))
    return overwrite(spark, out, output_dir(spark, root, "series"), ["huc8"]).select(*out.columns)


INGEST_FLOWS_SQL = "WITH " + CLEAN_FLOWS_SQL + """
SELECT location_id, split_part(location_id, '-', 1) AS source, split_part(location_id, '-', 2) AS site_or_reach,
       value_time, value, huc8, ingest_time FROM clean
"""


def upsert_flows(spark: SparkSession, root: str, batches_per_job: int = 16) -> DataFrame:
    """Merge streamflow batches (one per arrival day) into the stored series table.

    Batches are applied in day order; a ledger of applied batches lets a
    restarted run resume after the last one, and a batch applied twice
    changes nothing.
    """
    from deluge.operators.upsert import apply_batches
    flows = table(spark, root, "flows")
    return apply_batches(spark, flows, F.to_date("ingest_time"), output_dir(spark, root, "upsert"), batches_per_job)


UPSERT_FLOWS_SQL = "WITH " + CLEAN_FLOWS_SQL + """
SELECT location_id, value_time, value, huc8, ingest_time FROM clean
"""


def global_model_snapshots(spark: SparkSession, root: str, requests=None, write: bool = True) -> DataFrame:
    """Global-model discharge per reach at each (watershed, event time), through the river link."""
    from deluge.operators.globalmodel import global_snapshots, linked_series
    if requests is None:
        requests = with_each(watershed_codes(spark, root), [(t,) for t in DEFAULT_GLOBAL_TIMES], ["t"])
    elif isinstance(requests, list):
        requests = spark.createDataFrame(requests, "huc8 string, t string")
    requests = requests.withColumn("t", F.col("t").cast("timestamp_ntz"))
    gf, rc = table(spark, root, "global_flows"), table(spark, root, "rating_curves")
    snaps = global_snapshots(gf, rc, requests)
    if not write:
        return snaps
    overwrite(spark, linked_series(gf, rc, requests), output_dir(spark, root, "global_series"))
    # a label names the day only, so other times, or the same ones for other watersheds, are stored apart
    stored = append_missing(spark, snaps, output_dir(spark, root, "snapshots", f"global-{digest(requests.select('huc8', 't'))}"),
                            ["huc8", "event_label"], ["huc8", "event_label"])
    asked = requests.select(S.pad_huc(F.col("huc8")).alias("huc8"),
                            F.date_format("t", "yyyyMMdd").alias("event_label")).distinct()
    return stored.join(asked, ["huc8", "event_label"], "left_semi").select(*snaps.columns)


# Event times for the global model when none are given (on its 3-hourly lattice).
DEFAULT_GLOBAL_TIMES = ["2016-10-08 15:00:00", "2016-10-09 15:00:00"]

GLOBAL_MODEL_SNAPSHOTS_SQL = """
WITH links AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, link_no, feature_id FROM rating_curves
               WHERE link_no IS NOT NULL),
req AS (SELECT DISTINCT lpad(trim(w.huc8), 8, '0') AS huc8, t.t FROM watersheds w,
        (VALUES """ + ", ".join(f"(TIMESTAMP '{t}')" for t in DEFAULT_GLOBAL_TIMES) + """) t(t))
SELECT DISTINCT q.huc8, strftime(q.t, '%Y%m%d') AS event_label, l.feature_id, g.qout AS discharge
FROM req q JOIN links l ON l.huc8 = q.huc8 JOIN global_flows g ON g.rivid = l.link_no AND g.time = q.t
WHERE g.qout IS NOT NULL
"""


def prepare_reaches(spark: SparkSession, root: str, codes=None, order_filter=">=2", write: bool = True) -> DataFrame:
    """Distinct model reaches of each requested watershed, optionally filtered by stream order.

    A malformed order filter is reported and the job returns no rows.
    """
    from deluge.operators.reaches import order_predicate, reach_list
    rc = table(spark, root, "rating_curves")
    if codes is None:
        codes = watershed_codes(spark, root)
    elif isinstance(codes, list):
        codes = spark.createDataFrame([(c,) for c in codes], "huc8 string")
    try:
        pred = order_predicate(order_filter)
    except ValueError as e:
        import logging
        logging.getLogger("deluge").error("order filter rejected: %s", e)
        return spark.createDataFrame([], "huc8 string, feature_id bigint")
    out = reach_list(rc, codes, pred)
    if not write:
        return out
    return overwrite(spark, out, output_dir(spark, root, "reaches"), ["huc8"]).select("huc8", "feature_id")


PREPARE_REACHES_SQL = """
SELECT DISTINCT lpad(trim(r.huc8), 8, '0') AS huc8, r.feature_id FROM rating_curves r
WHERE lpad(trim(r.huc8), 8, '0') IN (SELECT lpad(trim(huc8), 8, '0') FROM watersheds) AND r.stream_order >= 2
"""


def gauge_crosswalk(spark: SparkSession, root: str, codes=None) -> DataFrame:
    """Gauges of each requested watershed with the reach each sits on."""
    links = require_columns(table(spark, root, "gauge_links"), ["location_id", "feature_id", "huc8"], "gauge_links")
    if codes is None:
        codes = watershed_codes(spark, root)
    elif isinstance(codes, list):
        codes = spark.createDataFrame([(c,) for c in codes], "huc8 string")
    codes = codes.select(S.pad_huc(F.col("huc8")).alias("huc8")).distinct()
    return (links.where(F.col("feature_id").isNotNull())
            .select(S.pad_huc(F.col("huc8")).alias("huc8"),
                    F.regexp_replace("location_id", "^usgs-", "").alias("site"), "feature_id")
            .join(codes, "huc8", "left_semi").distinct())


GAUGE_CROSSWALK_SQL = """
SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, regexp_replace(location_id, '^usgs-', '') AS site, feature_id
FROM gauge_links WHERE feature_id IS NOT NULL
  AND lpad(trim(huc8), 8, '0') IN (SELECT lpad(trim(huc8), 8, '0') FROM watersheds)
"""


def snapshot_files(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Write every snapshot file of a run as CSV and list name and row count per file.

    Files are model snapshots of the requests, gauge snapshots of the
    requests and model range reductions of the requested watersheds; each
    holds the columns feature_id, discharge.  Existing files are kept.
    """
    req = _default_requests(spark, root, requests)
    retro = retrospective_snapshots(spark, root, req, write=False)
    gauge = gauge_snapshots(spark, root, req, write=False)
    codes = req.select(S.pad_huc(F.col("huc8")).alias("huc8")).distinct()
    ranges = with_each(codes, DEFAULT_RANGES, ["start", "end", "reducer"])
    rr = range_reduce_snapshots(spark, root, ranges, write=False).withColumn("source", F.lit("NWM"))
    allsnap = retro.unionByName(gauge).unionByName(rr.select(*SNAPSHOT_COLUMNS))
    path = output_dir(spark, root, "snapshot_files")
    from deluge.session import path_exists
    from deluge.sources.tables import clustered
    keys = ["source", "event_label", "huc8"]
    if path_exists(spark, path):
        existing = (spark.read.schema("feature_id bigint, discharge double, source string, event_label string, "
                                      "huc8 string").option("header", True).csv(path).select(*keys).distinct())
        fresh = allsnap.join(existing, keys, "left_anti")
    else:
        fresh = allsnap
    clustered(fresh.select("feature_id", "discharge", *keys), keys).write.mode("append").partitionBy(*keys) \
        .option("header", True).csv(path)
    counts = allsnap.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.concat_ws("_", "source", "event_label", "huc8").alias("f"), *keys, "rows") \
        .select(F.concat(F.col("f"), F.lit(".csv")).alias("file_name"), "source", "event_label", "huc8", "rows")


def watershed_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Watersheds ordered by area with the running total of area, for sizing batch runs.

    Positions and totals come from a bucketed prefix sum, so no task holds
    the whole table.
    """
    from deluge.operators.ordering import running_total
    ws = table(spark, root, "watersheds").where(F.col("area_sqkm").isNotNull()) \
        .select(S.pad_huc(F.col("huc8")).alias("huc8"), "area_sqkm")
    ranked = running_total(ws, ["area_sqkm", "huc8"], "area_sqkm", "position", "cumulative_sqkm")
    return ranked.select("huc8", "area_sqkm", F.col("position").cast("int").alias("position"),
                         F.round("cumulative_sqkm", 2).alias("cumulative_sqkm"))


WATERSHED_RUNNING_TOTALS_SQL = """
SELECT lpad(trim(huc8), 8, '0') AS huc8, area_sqkm,
  CAST(row_number() OVER (ORDER BY area_sqkm, lpad(trim(huc8), 8, '0')) AS INTEGER) AS position,
  round(sum(area_sqkm) OVER (ORDER BY area_sqkm, lpad(trim(huc8), 8, '0') ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_sqkm
FROM watersheds WHERE area_sqkm IS NOT NULL
"""


SNAPSHOT_FILES_SQL = f"""
WITH retro AS ({RETROSPECTIVE_SNAPSHOTS_SQL}),
gauge AS ({GAUGE_SNAPSHOTS_SQL}),
rr AS ({RANGE_REDUCE_SNAPSHOTS_SQL}),
s AS (SELECT source, event_label, huc8 FROM retro UNION ALL SELECT source, event_label, huc8 FROM gauge
      UNION ALL SELECT 'NWM' AS source, event_label, huc8 FROM rr)
SELECT source || '_' || event_label || '_' || huc8 || '.csv' AS file_name, source, event_label, huc8, count(*) AS rows
FROM s GROUP BY source, event_label, huc8
"""
