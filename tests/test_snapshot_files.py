"""Snapshot files are written once: a rerun adds nothing and leaves existing files untouched."""

import os

from deluge.plans import streamflow
from deluge.session import output_dir


def _files(path):
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            if n.endswith(".csv"):
                p = os.path.join(d, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_rerun_keeps_files(spark, small):
    first = sorted(tuple(r) for r in streamflow.snapshot_files(spark, small).collect())
    path = output_dir(spark, small, "snapshot_files")
    before = _files(path)
    second = sorted(tuple(r) for r in streamflow.snapshot_files(spark, small).collect())
    assert first == second
    assert _files(path) == before
    names = {r[0] for r in first}
    folders = {os.path.relpath(os.path.dirname(p), path) for p in before}
    assert len(folders) == len(names)
