"""Spark session helpers and the shared output folder.

Jobs that write (snapshots, series tables, flood maps, checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``.  When that
setting is absent and Spark runs in local mode (tests, a laptop), a fresh
folder is created for the session; on a cluster an unset folder is an error,
because a machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", app: str = "deluge", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive query execution with partition coalescing
    and skew-join splitting, and no web UI.
    """
    b = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only in local mode,
    and only when it is unset, a new folder is made for this session.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="deluge-")
        sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[key], "checkpoints"))
    return _LOCAL_DIRS[key]


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder for outputs derived from the tables under ``root``.

    Outputs of different input roots never mix: the folder name carries a
    hash of the input root.
    """
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "deluge-out", tag, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
