"""Forecast jobs: ingestion, cycle completeness, cycle choice, snapshots, series.

A forecast cycle (range + issue time) is usable only when all of its
expected lead files arrived.  Completeness of every cycle is one
aggregation over distinct (range, cycle, lead) keys; choosing the newest
complete cycle within the look-back is one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.functions.timetext import add_hours, day_start
from deluge.operators import forecast as FC
from deluge.operators.series import pad_huc, watershed_reaches
from deluge.plans.common import log, table, watershed_codes
from deluge.session import output_dir
from deluge.sources.tables import overwrite

# Reference SQL: path parsing shared by the forecast jobs.
PARSED_FORECASTS_SQL = r"""
p AS (
  SELECT file_path, feature_id, streamflow,
    regexp_matches(file_path, '^nwm\.(\d{8})/([A-Za-z0-9_]+)/nwm\.t(\d{2})z\.(short_range|medium_range|long_range)\.channel_rt(_1)?\.f(\d{3})\.conus\.nc$') AS ok,
    regexp_extract(file_path, '^nwm\.(\d{8})/', 1) AS d8,
    regexp_extract(file_path, '/([A-Za-z0-9_]+)/', 1) AS folder,
    regexp_extract(file_path, 'nwm\.t(\d{2})z\.', 1) AS hh,
    regexp_extract(file_path, '\.(short_range|medium_range|long_range)\.', 1) AS forecast_range,
    regexp_extract(file_path, '\.f(\d{3})\.conus', 1) AS lll
  FROM forecasts
),
parsed AS (
  SELECT file_path, feature_id, streamflow, folder, forecast_range,
    CAST(try_strptime(d8, '%Y%m%d') AS TIMESTAMP) + to_hours(CAST(hh AS INTEGER)) AS cycle_time,
    CAST(lll AS INTEGER) AS lead_hour
  FROM p WHERE ok AND try_strptime(d8, '%Y%m%d') IS NOT NULL AND CAST(hh AS INTEGER) < 24
),
expected AS (
  SELECT 'short_range' AS forecast_range, range AS lead_hour FROM range(1, 18, 1)
  UNION ALL SELECT 'medium_range', range FROM range(3, 238, 3)
  UNION ALL SELECT 'long_range', range FROM range(6, 715, 6)
),
completeness AS (
  SELECT l.forecast_range, l.cycle_time, CAST(count(e.lead_hour) AS INTEGER) AS leads_present,
    CAST(CASE l.forecast_range WHEN 'short_range' THEN 17 WHEN 'medium_range' THEN 79 ELSE 119 END AS INTEGER) AS leads_expected
  FROM (SELECT DISTINCT forecast_range, cycle_time, lead_hour FROM parsed) l
  LEFT JOIN expected e ON e.forecast_range = l.forecast_range AND e.lead_hour = l.lead_hour
  GROUP BY l.forecast_range, l.cycle_time
),
ingested AS (
  SELECT forecast_range, cycle_time, lead_hour, cycle_time + to_hours(lead_hour) AS valid_time, feature_id,
         max(streamflow) AS discharge
  FROM parsed WHERE streamflow >= 0 GROUP BY forecast_range, cycle_time, lead_hour, feature_id
)"""


def ingest_forecasts(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Forecast table keyed by (range, cycle, lead, reach); fill values and bad paths quarantined.

    Written partitioned by range and cycle.
    """
    table_df, bad = FC.ingest(table(spark, root, "forecasts"))
    if not write:
        return table_df
    overwrite(spark, bad, output_dir(spark, root, "quarantine", "forecasts"))
    out = table_df.withColumn("cycle", F.date_format("cycle_time", "yyyyMMddHH"))
    stored = overwrite(spark, out, output_dir(spark, root, "forecast_table"), ["forecast_range", "cycle"])
    return stored.select(*table_df.columns)


INGEST_FORECASTS_SQL = "WITH " + PARSED_FORECASTS_SQL + "\nSELECT * FROM ingested"


def cycle_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast range and cycle: expected leads present and whether the cycle is complete."""
    return FC.cycle_completeness(table(spark, root, "forecasts"))


CYCLE_COMPLETENESS_SQL = "WITH " + PARSED_FORECASTS_SQL + """
SELECT forecast_range, cycle_time, leads_present, leads_expected, leads_present = leads_expected AS complete
FROM completeness"""

# Requests used when none are given: (range, date, hour) at and after the October 2016 event.
DEFAULT_CYCLE_REQUESTS = [("short_range", "2016-10-09", 23), ("short_range", "2016-10-08", 5),
                          ("medium_range", "2016-10-09", 20), ("medium_range", "2016-10-08", 7),
                          ("long_range", "2016-10-09", 23), ("long_range", "2016-10-07", 0)]


def latest_complete_cycle(spark: SparkSession, root: str, requests=None) -> DataFrame:
    """Newest complete cycle at or before each requested (range, date, hour) within the look-back."""
    if requests is None:
        requests = DEFAULT_CYCLE_REQUESTS
    if isinstance(requests, list):
        requests = spark.createDataFrame([(FC.canonical_range(r), d, int(h)) for r, d, h in requests],
                                         "forecast_range string, date string, hour int")
    comp = FC.cycle_completeness(table(spark, root, "forecasts"))
    return FC.latest_complete_cycle(comp, requests)


def _latest_cycle_sql():
    vals = ", ".join(f"('{r}', DATE '{d}', {h})" for r, d, h in DEFAULT_CYCLE_REQUESTS)
    return "WITH " + PARSED_FORECASTS_SQL + f""",
req AS (SELECT DISTINCT forecast_range,
          CAST(d AS TIMESTAMP) + to_hours(least(greatest(h, 0), 23) - (least(greatest(h, 0), 23) %
            CASE forecast_range WHEN 'short_range' THEN 1 WHEN 'medium_range' THEN 3 ELSE 6 END)) AS requested_cycle
        FROM (VALUES {vals}) t(forecast_range, d, h)),
cand AS (SELECT r.forecast_range, r.requested_cycle, k.range AS k,
           r.requested_cycle - to_hours(k.range * CASE r.forecast_range WHEN 'short_range' THEN 1 WHEN 'medium_range' THEN 3 ELSE 6 END) AS cycle_time
         FROM req r, range(0, 24) k
         WHERE k.range < CASE r.forecast_range WHEN 'short_range' THEN 24 WHEN 'medium_range' THEN 16 ELSE 8 END),
hit AS (SELECT c.forecast_range, c.requested_cycle, min(c.k) AS k FROM cand c
        JOIN completeness m ON m.forecast_range = c.forecast_range AND m.cycle_time = c.cycle_time
        WHERE m.leads_present = m.leads_expected GROUP BY ALL)
SELECT r.forecast_range, r.requested_cycle,
  r.requested_cycle - to_hours(h.k * CASE r.forecast_range WHEN 'short_range' THEN 1 WHEN 'medium_range' THEN 3 ELSE 6 END) AS chosen_cycle,
  CAST(h.k AS INTEGER) AS steps_back
FROM req r LEFT JOIN hit h USING (forecast_range, requested_cycle)"""


LATEST_COMPLETE_CYCLE_SQL = _latest_cycle_sql()

# The forecast request used when none is given.
DEFAULT_FORECAST = ("medium_range", "2016-10-09", 20, "median")


def forecast_snapshots(spark: SparkSession, root: str, codes=None, forecast_range: str = DEFAULT_FORECAST[0],
                       date: str | None = DEFAULT_FORECAST[1], hour: int | None = DEFAULT_FORECAST[2],
                       reducer: str = DEFAULT_FORECAST[3], write: bool = True, now=None) -> DataFrame:
    """Discharge per reach and valid hour (short) or valid day (medium, long) of the chosen cycle.

    The cycle is the newest complete one at or before the requested cycle
    within the look-back; none found is reported and gives no rows.  A
    missing day or hour is taken from ``now`` (default: the clock) as in
    :func:`deluge.operators.forecast.default_cycle`.
    """
    rng = FC.canonical_range(forecast_range)
    date, hour = FC.default_cycle(rng, date, hour, now)
    FC.reduce_column(reducer)
    fc = table(spark, root, "forecasts")
    req = spark.createDataFrame([(rng, date, int(hour))], "forecast_range string, date string, hour int")
    chosen = FC.latest_complete_cycle(FC.cycle_completeness(fc), req)
    # One request gives at most one chosen cycle: a single value, taken to the driver once and used as a
    # literal filter, so the completeness aggregation over all forecast rows runs once.
    first = chosen.select("chosen_cycle").where(F.col("chosen_cycle").isNotNull()).first()
    if first is None:
        log.warning("no complete %s cycle at or before %s %02d:00 within the look-back", rng, date, int(hour))
        this_cycle = F.lit(False)
    else:
        this_cycle = F.col("cycle_time") == F.lit(first["chosen_cycle"])
        # the day's folder begins every path of the cycle, which lets the scan skip other days
        fc = fc.where(F.col("file_path").startswith(f"nwm.{first['chosen_cycle']:%Y%m%d}/"))
    rows = (FC.parse_path(fc).where(F.col("parsed") & (F.col("forecast_range") == rng) & (F.col("streamflow") >= 0) & this_cycle)
            .select("file_path", "feature_id", "streamflow", "cycle_time", "lead_hour").distinct())
    if codes is None:
        codes = watershed_codes(spark, root)
    elif isinstance(codes, list):
        codes = spark.createDataFrame([(c,) for c in codes], "huc8 string")
    reaches = watershed_reaches(table(spark, root, "rating_curves")).join(
        codes.select(pad_huc(F.col("huc8")).alias("huc8")), "huc8", "left_semi")
    rows = rows.join(reaches, "feature_id").withColumnRenamed("streamflow", "discharge")
    if rng == "short_range":
        out = (rows.withColumn("valid_time", add_hours(F.col("cycle_time"), F.col("lead_hour")))
               .groupBy("huc8", "cycle_time", "valid_time", "feature_id")
               .agg(FC.reduce_column(reducer).alias("discharge")))
    else:
        out = (FC.daily_reduce(rows, reducer, ["huc8", "cycle_time", "feature_id"])
               .withColumn("valid_time", day_start(F.col("valid_day"))))
    out = out.select("huc8", "cycle_time", F.lit(rng).alias("forecast_range"), "valid_time", "feature_id",
                     "discharge")
    if not write:
        return out
    stored = overwrite(spark, out.withColumn("valid", F.date_format("valid_time", "yyyyMMddHH")),
                       output_dir(spark, root, "snapshots", "forecast", rng), ["huc8", "valid"])
    return stored.select(*out.columns)


def forecast_snapshots_sql(rng: str, d: str, h: int, red: str) -> str:
    step = FC.CYCLE_STEP[rng]
    tries = FC.LOOKBACK_TRIES[rng]
    agg = {"median": "median", "minimum": "min", "maximum": "max", "mean": "avg"}[red]
    hh = h - h % step
    return "WITH " + PARSED_FORECASTS_SQL + f""",
chosen AS (
  SELECT max(c.cycle_time) AS cycle_time FROM completeness c
  WHERE c.forecast_range = '{rng}' AND c.leads_present = c.leads_expected
    AND c.cycle_time <= TIMESTAMP '{d} 00:00:00' + INTERVAL {hh} HOUR
    AND c.cycle_time > TIMESTAMP '{d} 00:00:00' + INTERVAL {hh} HOUR - INTERVAL {step * tries} HOUR
    AND (hour(c.cycle_time) % {step}) = 0
),
reaches AS (SELECT DISTINCT lpad(trim(huc8), 8, '0') AS huc8, feature_id FROM rating_curves
            WHERE lpad(trim(huc8), 8, '0') IN (SELECT lpad(trim(huc8), 8, '0') FROM watersheds)),
rows AS (SELECT DISTINCT p.file_path, p.feature_id, p.streamflow, p.cycle_time, p.lead_hour FROM parsed p
         WHERE p.forecast_range = '{rng}' AND p.streamflow >= 0 AND p.cycle_time = (SELECT cycle_time FROM chosen))
SELECT r.huc8, w.cycle_time, '{rng}' AS forecast_range,
  CAST(CAST(w.cycle_time AS DATE) + CAST((w.lead_hour + hour(w.cycle_time)) // 24 AS INTEGER) AS TIMESTAMP) AS valid_time,
  w.feature_id, {agg}(w.streamflow) AS discharge
FROM rows w JOIN reaches r ON r.feature_id = w.feature_id
GROUP BY ALL"""


FORECAST_SNAPSHOTS_SQL = forecast_snapshots_sql(*DEFAULT_FORECAST)


def forecast_daily_all_cycles(spark: SparkSession, root: str, reducer: str = "median") -> DataFrame:
    """Every complete medium and long cycle reduced to one value per reach and valid day."""
    fc = table(spark, root, "forecasts")
    ingested, _ = FC.ingest(fc)
    done = FC.cycle_completeness(fc).where("complete").select("forecast_range", "cycle_time")
    rows = (ingested.where(F.col("forecast_range").isin("medium_range", "long_range"))
            .join(done, ["forecast_range", "cycle_time"], "left_semi"))
    return FC.daily_reduce(rows, reducer, ["forecast_range", "cycle_time", "feature_id"]).select(
        "forecast_range", "cycle_time", "valid_day", "feature_id", "discharge", "leads")


FORECAST_DAILY_ALL_CYCLES_SQL = "WITH " + PARSED_FORECASTS_SQL + """
SELECT i.forecast_range, i.cycle_time,
  CAST(i.cycle_time AS DATE) + CAST((i.lead_hour + hour(i.cycle_time)) // 24 AS INTEGER) AS valid_day,
  i.feature_id, median(i.discharge) AS discharge, CAST(count(*) AS INTEGER) AS leads
FROM ingested i JOIN completeness c ON c.forecast_range = i.forecast_range AND c.cycle_time = i.cycle_time
WHERE c.leads_present = c.leads_expected AND i.forecast_range IN ('medium_range', 'long_range')
GROUP BY ALL"""


def short_range_series(spark: SparkSession, root: str, huc8: str | None = None) -> DataFrame:
    """Hourly series of every reach from every complete short-range cycle."""
    fc = table(spark, root, "forecasts")
    ingested, _ = FC.ingest(fc)
    done = FC.cycle_completeness(fc).where("complete").select("forecast_range", "cycle_time")
    rows = (ingested.where(F.col("forecast_range") == "short_range")
            .join(done, ["forecast_range", "cycle_time"], "left_semi"))
    if huc8 is not None:
        reaches = watershed_reaches(table(spark, root, "rating_curves")).where(F.col("huc8") == huc8.zfill(8))
        rows = rows.join(reaches.select("feature_id"), "feature_id", "left_semi")
    return rows.select("cycle_time", "feature_id", "valid_time", "lead_hour", "discharge")


SHORT_RANGE_SERIES_SQL = "WITH " + PARSED_FORECASTS_SQL + """
SELECT i.cycle_time, i.feature_id, i.valid_time, i.lead_hour, i.discharge
FROM ingested i JOIN completeness c ON c.forecast_range = i.forecast_range AND c.cycle_time = i.cycle_time
WHERE c.leads_present = c.leads_expected AND i.forecast_range = 'short_range'"""


def forecast_path_check(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct forecast file path that breaks a naming rule, with the first broken rule."""
    return FC.path_problems(table(spark, root, "forecasts"))


FORECAST_PATH_CHECK_SQL = "WITH " + PARSED_FORECASTS_SQL + """,
allp AS (SELECT DISTINCT file_path FROM forecasts),
pp AS (SELECT DISTINCT file_path, folder, forecast_range, cycle_time, lead_hour FROM parsed),
j AS (
  SELECT a.file_path, pp.folder, pp.forecast_range, pp.cycle_time, pp.lead_hour, e.lead_hour AS el
  FROM allp a LEFT JOIN pp USING (file_path)
  LEFT JOIN expected e ON e.forecast_range = pp.forecast_range AND e.lead_hour = pp.lead_hour
),
r AS (
  SELECT file_path, CASE
    WHEN cycle_time IS NULL THEN 'parse'
    WHEN folder <> CASE forecast_range WHEN 'short_range' THEN 'short_range'
                        WHEN 'medium_range' THEN CASE WHEN CAST(cycle_time AS DATE) BETWEEN DATE '2018-09-17' AND DATE '2019-06-18'
                                                      THEN 'medium_range' ELSE 'medium_range_mem1' END
                        ELSE 'long_range_mem1' END THEN 'folder'
    WHEN el IS NULL THEN 'lead'
    WHEN hour(cycle_time) % CASE forecast_range WHEN 'short_range' THEN 1 WHEN 'medium_range' THEN 3 ELSE 6 END <> 0 THEN 'cycle'
  END AS reason FROM j
)
SELECT file_path, reason FROM r WHERE reason IS NOT NULL"""
