"""Shared pieces of the corpus operators: tables, folders for written steps, column helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.session import shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name in the cluster's shared storage that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder for steps that nothing reads after the block; it is removed then."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        removed(spark, folder)


def removed(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes the shuffle files of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, on request inside a given folder, and read it back.

    Later steps read the stored rows, so a lost executor costs no earlier
    work, and each row is computed once however often it is used.
    """
    path = f"{folder}/{purpose}-{uuid.uuid4().hex}" if folder else new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the value's text modulo ``folds`` (a null value counts as empty text)."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run: those with the smallest hash of ``key``."""
    return df.orderBy(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), key).limit(rows)


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcasting if it has few enough; else joins shuffle as usual."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows with one value of the first column, a long, are never torn apart."""
    held: list[pa.RecordBatch] = []
    for rows in batches:
        if not len(rows):
            continue
        group = rows.column(0).to_numpy()
        start = int(np.searchsorted(group, group[-1]))
        if held and (start or held[-1].column(0)[-1].as_py() != group[0]):
            yield pa.Table.from_batches([*held, rows.slice(0, start)]).combine_chunks().to_batches()[0]
            held = []
        elif start:
            yield rows.slice(0, start)
        held.append(rows.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
