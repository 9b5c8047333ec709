"""deluge: flood-inundation analytics on Spark.

The library turns streamflow series, rating curves, height-above-drainage
cell tables and a benchmark flood-map catalogue into discharge snapshots,
flood maps, skill scores, contingency scores and exposure counts, for many
watersheds and events at once.  Every operator takes and returns Spark
DataFrames and is written with built-in column expressions, so that
Catalyst can push filters to the parquet scans and keep the work inside
whole-stage code generation.

Layout:

* ``deluge.sources``    -- declared schemas and table readers / writers
* ``deluge.functions``  -- column expressions (time texts, geometry, catalogue text, features)
* ``deluge.operators``  -- DataFrame -> DataFrame operators
* ``deluge.plans``      -- the jobs users run, one function per job taking ``(spark, root, ...)``
* ``deluge.streaming``  -- Structured Streaming forms of the forecast and streamflow jobs
"""

__version__ = "0.1.0"
