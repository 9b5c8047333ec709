"""Shared pieces of the jobs: table access, default requests, reference SQL snippets.

Every job takes ``(spark, root, ...)`` where ``root`` is the folder holding
the input tables; all other arguments have defaults that describe a typical
run, so each job can also run as ``job(spark, root)``.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators.series import pad_huc
from deluge.session import shared_dir
from deluge.sources.tables import read_table

log = logging.getLogger("deluge")

# Event requests used when none are given: days and instants of the flood of
# 8-9 October 2016, plus one text that is neither, to exercise validation.
DEFAULT_EVENT_TEXTS = ["2016-10-08", "2016-10-08 15:00:00", "2016-10-09 15:00:00",
                       "2016/10/09 16:00:00", " 2016-10-09 17:00:00 ", "2016-10-09T17"]
# The event a single flood map is made for when none is given.
DEFAULT_MAP_EVENT = "2016-10-08"
# Period used by period-based jobs when none is given (inclusive ends).
DEFAULT_START = "2016-10-01 00:00:00"
DEFAULT_END = "2016-10-15 23:59:59"
# The whole record of the series tables, for skill scores.
RECORD_START = "2016-09-01 00:00:00"
RECORD_END = "2016-12-31 23:59:59"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def watershed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every watershed code of the attribute table, padded to 8 characters."""
    return table(spark, root, "watersheds").select(pad_huc(F.col("huc8")).alias("huc8")).distinct()


def requests_for(codes: DataFrame, texts: list[str]) -> DataFrame:
    """(huc8, request) for every code and every request text."""
    return codes.select("huc8", F.explode(F.array(*[F.lit(t) for t in texts])).alias("request"))


def with_each(df: DataFrame, rows: list[tuple], ddl_names: list[str]) -> DataFrame:
    """Repeat every row of ``df`` once per parameter tuple (an inline array, not a join)."""
    arr = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(r, ddl_names)]) for r in rows])
    return df.select("*", F.inline(arr))


def report(kind: str, df: DataFrame, shown: int = 20) -> int:
    """Write a diagnostic table (invalid requests, missing ids) whole, log where it lies, and return its row count.

    The log also names the first few rows; only those reach the driver.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/deluge-out/reports/{kind.split(' (')[0].replace(' ', '-')}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    n = stored.count()
    if n:
        log.warning("%s: %d rows in %s, such as %s", kind, n, path, [tuple(r) for r in stored.limit(shown).collect()])
    return n


def digest(df: DataFrame) -> str:
    """A short name for a table's distinct rows, whatever their order; part of the place where a job stores results."""
    rows = df.distinct()
    found = rows.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*[F.col(c).cast("string") for c in df.columns]).cast("decimal(38,0)")).alias("sum")).first()
    return hashlib.sha1(f"{found.n} {found.sum}".encode()).hexdigest()[:16]


def sql_values(texts: list[str]) -> str:
    """A SQL VALUES list of text literals."""
    return ", ".join("('" + t.replace("'", "''") + "')" for t in texts)


# Reference SQL building blocks (DuckDB), over views named like the tables.
CLEAN_FLOWS_SQL = """
good AS (
  SELECT location_id, value_time, value, huc8, ingest_time FROM flows
  WHERE value IS NOT NULL AND value >= 0 AND regexp_matches(location_id, '^(nwm30|usgs)-[0-9]+$')
),
clean AS (
  SELECT location_id, value_time, value, huc8, ingest_time FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, value_time
                                 ORDER BY ingest_time DESC, value DESC, huc8 DESC) AS rn FROM good)
  WHERE rn = 1
)"""

REQUESTS_SQL = """
req_raw AS (
  SELECT DISTINCT lpad(trim(w.huc8), 8, '0') AS huc8, replace(trim(t.request), '/', '-') AS r
  FROM watersheds w, (VALUES {values}) t(request)
),
req AS (
  SELECT huc8,
    CASE WHEN regexp_matches(r, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND try_strptime(r, '%Y-%m-%d') IS NOT NULL THEN 'date'
         WHEN regexp_matches(r, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
              AND try_strptime(r, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'datetime'
         ELSE 'invalid' END AS kind, r
  FROM req_raw
),
req_ok AS (
  SELECT DISTINCT huc8, kind,
    CASE WHEN kind = 'date' THEN CAST(strptime(r, '%Y-%m-%d') AS DATE)
         ELSE CAST(strptime(r, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day,
    CASE WHEN kind = 'datetime' THEN strptime(r, '%Y-%m-%d %H:%M:%S') END AS instant,
    CASE WHEN kind = 'date' THEN strftime(strptime(r, '%Y-%m-%d'), '%Y%m%d')
         ELSE strftime(strptime(r, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H%M%S') END AS event_label
  FROM req WHERE kind <> 'invalid'
)"""


def requests_sql(texts: list[str]) -> str:
    return REQUESTS_SQL.format(values=sql_values(texts))
