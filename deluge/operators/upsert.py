"""Batch upserts of streamflow rows into a stored series table.

The stored table is merge-on-read: each applied batch appends its good
rows (already reduced to one row per key within the batch), and reading the
table keeps, per (location_id, value_time), the row with the latest
``ingest_time`` (ties: larger value).  That rule is commutative and
idempotent, so a batch applied twice, or a restart after a stop between the
data write and the ledger write, changes nothing.  A ledger of applied
batch ids lets a restarted run resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators.series import bad_reason, latest_revision
from deluge.session import path_exists
from deluge.sources.tables import dealt

KEYS = ["location_id", "value_time"]
COLUMNS = ["location_id", "value_time", "value", "huc8", "ingest_time"]


def applied_batches(spark: SparkSession, table_dir: str) -> set[str]:
    ledger = f"{table_dir}/_ledger"
    if not path_exists(spark, ledger):
        return set()
    return {r.batch for r in spark.read.schema("batch string").parquet(ledger).distinct().collect()}


def stored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: newest revision per key over all applied rows."""
    schema = "location_id string, value_time timestamp_ntz, value double, huc8 string, " \
             "ingest_time timestamp_ntz, batch string"
    path = f"{table_dir}/rows"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*COLUMNS)
    rows = spark.read.schema(schema).parquet(path)
    return latest_revision(dealt(rows, rows.count(), KEYS), KEYS, ["huc8"]).select(*COLUMNS)


def upsert_batch(spark: SparkSession, rows: DataFrame, batch_ids: list[str], table_dir: str, size: int | None = None) -> None:
    """Apply the rows of some batches (column ``batch``) and record them in the ledger.

    ``size`` is the number of rows, if the caller knows it.
    """
    tagged = rows.withColumn("reason", bad_reason(F.col("value"), F.col("location_id")))
    tagged.where(F.col("reason").isNotNull()).write.mode("append").partitionBy("batch") \
        .parquet(f"{table_dir}/quarantine")
    good = tagged.where(F.col("reason").isNull())
    good = dealt(good, rows.count() if size is None else size, KEYS)
    merged = latest_revision(good, KEYS, ["huc8"]).withColumn("batch", F.lit(batch_ids[-1]))
    merged.select(*COLUMNS, "batch").write.mode("append").partitionBy("batch").parquet(f"{table_dir}/rows")
    spark.createDataFrame([(b,) for b in batch_ids], "batch string").write.mode("append") \
        .parquet(f"{table_dir}/_ledger")


def apply_batches(spark: SparkSession, rows: DataFrame, batch_key: Column, table_dir: str,
                  batches_per_job: int = 16) -> DataFrame:
    """Apply every pending batch in batch order and return the stored table.

    ``batch_key`` names each row's batch (for instance its arrival day).
    Consecutive pending batches are applied ``batches_per_job`` at a time;
    the ledger is written after each job's data commit.
    """
    tagged = rows.withColumn("batch", batch_key.cast("string"))
    sizes = {r.batch: r["count"] for r in tagged.groupBy("batch").count().collect() if r.batch is not None}
    done = applied_batches(spark, table_dir)
    pending = [b for b in sorted(sizes) if b not in done]
    for i in range(0, len(pending), max(1, batches_per_job)):
        chunk = pending[i:i + batches_per_job]
        upsert_batch(spark, tagged.where(F.col("batch").isin(chunk)), chunk, table_dir, sum(sizes[b] for b in chunk))
    return stored_table(spark, table_dir)


def update_columns(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` with the non-null values of ``updates`` written over its matching rows.

    Rows match on ``keys``; a column of ``updates`` that ``base`` lacks is
    ignored, a null in ``updates`` keeps the old value, and rows of
    ``updates`` without a match are not added.  Where ``updates`` repeats a
    key, the largest non-null value of each column is taken, so the result
    keeps exactly one row per row of ``base``.
    """
    cols = [c for c in updates.columns if c in base.columns and c not in keys]
    one = updates.groupBy(*keys).agg(*[F.max(c).alias(f"_new_{c}") for c in cols])
    j = base.join(one, keys, "left")
    return j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                      for c in base.columns])
