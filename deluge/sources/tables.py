"""Readers and writers for the input and output tables.

Input tables are parquet files ``<root>/<name>.parquet``.  Reading applies
the declared schema, so scans prune columns and push filters; the schema
check compares the file's own schema with the declared one and fails on a
missing column or a type that does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deluge.session import path_exists
from deluge.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    got = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in got:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if got[f.name] != f.dataType:
            raise SchemaMismatch(f"{name}: column {f.name} is {got[f.name].simpleString()}, "
                                 f"declared {f.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read one input table with its declared schema."""
    path = table_path(root, name)
    declared = SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> DataFrame:
    """Fail before planning when columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{what}: missing columns {', '.join(missing)}")
    return df


def written_keys(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame | None:
    """Distinct key values already stored in a written table, or None if there is none."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*keys).distinct()


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Gather rows of one output partition into few tasks before a partitioned write.

    Without it every task writes a file into every partition folder it
    holds rows of (tasks x folders small files).  The rebalance hint
    clusters by the partition columns, and adaptive execution splits a
    partition value holding many rows over several tasks and merges small
    ones, so a hot watershed does not land in a single task.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def dealt(df: DataFrame, rows: int, keys: list[str], per_task: int = 2_500_000) -> DataFrame:
    """Bring rows with equal ``keys`` together in tasks of about ``per_task`` rows.

    ``rows`` is how many rows there are at most.  Grouping afterwards needs
    no step in the tasks that read files, which would hold all rows of a file
    split at once, and more rows make more tasks, not larger ones.
    """
    least = min(df.sparkSession.sparkContext.defaultParallelism, rows // 100_000 + 1)
    return df.repartition(max(least, rows // per_task + 1), *keys)


def append_missing(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                   partition_by: list[str], gather: bool = True) -> DataFrame:
    """Append the rows of ``df`` whose keys are not yet stored, then read the stored table.

    Stored keys are left untouched, so a rerun writes nothing new.  The
    returned DataFrame reads the stored table back, which also cuts the
    lineage of the computation.  Without ``gather`` the rows are written from
    the tasks that make them, for tables already dealt by their partitions.
    """
    schema = df.schema
    existing = written_keys(spark, path, schema, keys)
    fresh = df if existing is None else df.join(existing, keys, "left_anti")
    (clustered(fresh, partition_by) if gather else fresh).write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def overwrite(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and read it back."""
    w = clustered(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
