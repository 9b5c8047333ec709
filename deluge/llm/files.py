"""Binary files in the cluster's shared storage, written and read inside tasks."""

from __future__ import annotations

import io
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def write_bytes(uri: str, parts) -> None:
    """Write a file in one step: it appears under its name only when whole, so a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        for data in parts:
            out.write(data)
    store.move(part, path)


def save_array(uri: str, array: np.ndarray) -> None:
    head = io.BytesIO()
    np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(array))
    write_bytes(uri, [head.getvalue(), np.ascontiguousarray(array).data])


def map_array(uri: str) -> np.ndarray:
    """Memory-map a stored array.

    A file on a mounted file system is mapped where it lies; one in another
    store is first copied to this process's temporary folder.
    """
    store, path = fs.FileSystem.from_uri(uri)
    if not isinstance(store, fs.LocalFileSystem):
        with tempfile.NamedTemporaryFile(suffix=".npy") as copy, store.open_input_stream(path) as source:
            while data := source.read(1 << 24):
                copy.write(data)
            copy.flush()
            return np.load(copy.name, mmap_mode="r")  # stays mapped after the name is gone
    return np.load(path, mmap_mode="r")


def read_rows(uri: str) -> pa.Table | None:
    """All rows of a folder of Parquet files, or None if there is no such folder."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    return pq.read_table(path, filesystem=store, partitioning=None)
