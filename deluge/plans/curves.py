"""Rating-curve jobs: validation, nearest-point lookup, segment stages for an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import rating as R
from deluge.operators import series as S
from deluge.plans.common import CLEAN_FLOWS_SQL, DEFAULT_MAP_EVENT, requests_for, requests_sql, table, watershed_codes
from deluge.session import output_dir
from deluge.sources.tables import overwrite


def rating_curve_check(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Per segment: points, missing discharges, repeats and falls; clean curves are written."""
    rc = table(spark, root, "rating_curves")
    if write:
        overwrite(spark, R.clean_curves(rc), output_dir(spark, root, "clean_curves"))
    return R.curve_check(rc)


RATING_CURVE_CHECK_SQL = """
WITH c AS (SELECT hydro_id, branch_id, count(DISTINCT stage) AS points,
             count(*) FILTER (WHERE discharge_cms IS NULL) AS null_discharge, count(*) AS n
           FROM rating_curves GROUP BY ALL),
d AS (SELECT hydro_id, branch_id, count(*) AS dn FROM (SELECT DISTINCT * FROM rating_curves) GROUP BY ALL),
p AS (SELECT DISTINCT hydro_id, branch_id, stage, discharge_cms FROM rating_curves WHERE discharge_cms IS NOT NULL),
f AS (SELECT hydro_id, branch_id, count(*) FILTER (WHERE discharge_cms < prev) AS falls FROM (
        SELECT *, lag(discharge_cms) OVER (PARTITION BY hydro_id, branch_id ORDER BY stage, discharge_cms) AS prev FROM p)
      GROUP BY ALL)
SELECT c.hydro_id, c.branch_id, c.points, c.null_discharge, c.n - d.dn AS repeated, coalesce(f.falls, 0) AS falls,
  c.null_discharge = 0 AND coalesce(f.falls, 0) = 0 AS valid
FROM c JOIN d USING (hydro_id, branch_id) LEFT JOIN f USING (hydro_id, branch_id)
"""

# Discharge looked up when none is given (m³/s), and segments asked for by default: all of them.
DEFAULT_LOOKUP_DISCHARGE = 100.0


def stage_at_discharge(spark: SparkSession, root: str, pairs=None, q: float = DEFAULT_LOOKUP_DISCHARGE) -> DataFrame:
    """Stage of the rating-curve point nearest to discharge ``q`` for each requested segment."""
    rc = table(spark, root, "rating_curves")
    if pairs is None:
        pairs = rc.select("hydro_id", "branch_id").distinct()
    elif isinstance(pairs, list):
        pairs = spark.createDataFrame([(str(h), str(b)) for h, b in pairs], "hydro_id string, branch_id string")
    return R.nearest_point_stage(rc, pairs, q)


STAGE_AT_DISCHARGE_SQL = f"""
SELECT hydro_id, branch_id, stage, discharge_cms FROM (
  SELECT *, row_number() OVER (PARTITION BY hydro_id, branch_id
                               ORDER BY abs(discharge_cms - {DEFAULT_LOOKUP_DISCHARGE}), stage, discharge_cms) rn
  FROM rating_curves WHERE discharge_cms IS NOT NULL) WHERE rn = 1
"""


def map_requests(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """(huc8, request) rows for flood maps: by default every watershed at the default event."""
    if requests is None:
        return requests_for(watershed_codes(spark, root), [DEFAULT_MAP_EVENT])
    if isinstance(requests, list):
        return spark.createDataFrame(requests, "huc8 string, request string")
    return requests


def staged_segments(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Stage per segment and event: (huc8, event_label, hydro_id, branch_id, feature_id, discharge, stage)."""
    rc = table(spark, root, "rating_curves")
    req = map_requests(spark, root, requests)
    snaps = S.retrospective_snapshots(table(spark, root, "flows"), rc, req)
    segs = rc.select(S.pad_huc(F.col("huc8")).alias("huc8"), "hydro_id", "branch_id", "feature_id").distinct()
    segq = segs.join(snaps.select("huc8", "event_label", "feature_id", F.col("discharge").alias("q")),
                     ["huc8", "feature_id"])
    staged = R.stage_for_discharge(R.curve_points(rc, ["hydro_id"]), segq, ["hydro_id"])
    return staged.select("huc8", "event_label", "hydro_id", "branch_id", "feature_id",
                         F.col("q").alias("discharge"), "stage")


def segment_stages(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Water stage per river segment for an event, from its reach's discharge and rating curve."""
    return staged_segments(spark, root, requests).select("hydro_id", "branch_id", "feature_id", "discharge", "stage")


# Reference SQL: segment stages at the default event (CTEs ending in ``staged``).
STAGED_SEGMENTS_CTES = CLEAN_FLOWS_SQL + "," + requests_sql([DEFAULT_MAP_EVENT]) + """,
reaches AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, feature_id FROM rating_curves),
model AS (SELECT CAST(substr(location_id, 7) AS BIGINT) AS feature_id, value_time, value FROM clean
          WHERE location_id LIKE 'nwm30-%'),
snap AS (SELECT q.huc8, r.feature_id, avg(m.value) AS q FROM req_ok q JOIN reaches r ON r.huc8 = q.huc8
         JOIN model m ON m.feature_id = r.feature_id AND CAST(m.value_time AS DATE) = q.day GROUP BY ALL),
segs AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, hydro_id, branch_id, feature_id FROM rating_curves),
pts AS (SELECT hydro_id, stage, discharge_cms AS d,
          row_number() OVER (PARTITION BY hydro_id ORDER BY stage, discharge_cms) AS i,
          lead(stage) OVER (PARTITION BY hydro_id ORDER BY stage, discharge_cms) AS s1,
          lead(discharge_cms) OVER (PARTITION BY hydro_id ORDER BY stage, discharge_cms) AS d1
        FROM (SELECT DISTINCT hydro_id, stage, discharge_cms FROM rating_curves WHERE discharge_cms IS NOT NULL)),
ends AS (SELECT hydro_id, arg_min(stage, i) AS fs, arg_min(d, i) AS fd, arg_max(stage, i) AS ls, arg_max(d, i) AS ld
         FROM pts GROUP BY hydro_id),
sq AS (SELECT s.huc8, s.hydro_id, s.branch_id, s.feature_id, n.q, e.fs, e.fd, e.ls, e.ld
       FROM segs s JOIN snap n ON n.huc8 = s.huc8 AND n.feature_id = s.feature_id JOIN ends e ON e.hydro_id = s.hydro_id),
interp AS (SELECT sq.hydro_id, sq.q, arg_min(p.stage + (sq.q - p.d) * (p.s1 - p.stage) / (p.d1 - p.d), p.i) AS st
           FROM sq JOIN pts p ON p.hydro_id = sq.hydro_id AND p.d <= sq.q AND sq.q < p.d1 GROUP BY ALL),
staged AS (SELECT sq.huc8, sq.hydro_id, sq.branch_id, sq.feature_id, sq.q AS discharge,
  CASE WHEN sq.q < sq.fd THEN sq.fs WHEN sq.q >= sq.ld THEN sq.ls ELSE i.st END AS stage
  FROM sq LEFT JOIN interp i ON i.hydro_id = sq.hydro_id AND i.q = sq.q)"""

SEGMENT_STAGES_SQL = "WITH " + STAGED_SEGMENTS_CTES + """
SELECT hydro_id, branch_id, feature_id, discharge, stage FROM staged
"""
