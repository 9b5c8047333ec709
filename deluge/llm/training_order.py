"""Write token sequences to binary shards in a shuffled training order.

Every sequence has a number in corpus order.  A keyed Feistel network
permutes the smallest even power of two that covers all numbers, and is
applied again until the result is a number in use; that gives each sequence
its own slot without a table of the order.  Slots are split into ranges,
and each range is written as one file of fixed stride: a reader finds slot
s by arithmetic and can stop and resume anywhere.

The corpus is tokenised twice, first to count and then to write, which
costs less storage than keeping the ids in between.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import new_folder, written
from deluge.llm.files import map_array, save_array
from deluge.llm.textscan import chunks, mix
from deluge.llm.tokens import Tokens, vocabulary

LENGTH = 1024
SLOTS_PER_SHARD = 4096
END_ID = 0
ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each number below ``size``; every slot below ``size`` is taken exactly once."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, left = np.asarray(numbers).astype(np.uint64), np.arange(len(numbers))
    while len(left):
        x = out[left]
        a, b = x >> half, x & low
        for k in range(ROUNDS):
            secret = np.uint64((key * 0x9E3779B97F4A7C15 + k * 0xBF58476D1CE4E5B9) % 2**64)
            a, b = b, a ^ (mix(mix(b + secret) + secret) & low)
        out[left] = x = a << half | b
        left = left[x >= size]
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokens: Tokens, length: int) -> Iterator[tuple[np.ndarray, list]]:
    """Cut a partition's ids, an end after each text, into sequences, each with the documents it has ids of.

    The partition's last sequence is filled up with ends.
    """
    ids, starts, names = np.zeros(0, np.uint32), np.zeros(0, np.int64), []
    for rows in batches:
        documents = rows.column(0).to_pylist()
        for t in chunks(rows.column(1), 4 << 20):
            found, at = tokens.encode(t)
            starts = np.concatenate([starts, len(ids) + at[:-1] + np.arange(len(at) - 1)])
            names += documents[t.lo:t.hi]
            ids = np.concatenate([ids, np.insert(found, at[1:], np.uint32(END_ID))])
            whole = len(ids) // length * length
            for lo in range(0, whole, length):
                yield ids[lo:lo + length], names[np.searchsorted(starts, lo, "right") - 1:np.searchsorted(starts, lo + length)]
            first = int(np.searchsorted(starts, whole, "right")) - 1
            ids, starts, names = ids[whole:], starts[first:] - whole, names[first:]
    if len(ids):
        yield np.pad(ids, (0, length - len(ids)), constant_values=END_ID), names


def write_order(documents: DataFrame, key: int = 1, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                slots_per_shard: int = SLOTS_PER_SHARD, tokenizer: bytes | None = None, folder: str | None = None) -> DataFrame:
    """Write all sequences in training order and list them.

    Returns per sequence its ``slot``, ``shard``, ``path`` of the shard,
    ``row`` in it, ``ids_crc32`` and ``documents``, the ids of the documents
    it holds parts of.  Shard k holds slots from k times ``slots_per_shard``;
    each is a two-dimensional array of unsigned ids with ``length`` columns
    (16 bits wide if the vocabulary allows).  Another ``key`` gives another
    order.  A null text counts as empty and takes one end id; an empty table
    writes nothing.  The files stay; a run writes to a folder of its own
    unless one is given.
    """
    spark = documents.sparkSession
    file = tokenizer or vocabulary(name="byte_bpe_50k.tiktoken")
    held = spark.sparkContext.broadcast(file)
    folder = folder or new_folder(spark, "training-order")
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(id_column, text_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total, top = Tokens(held.value), 0, 0
        for part in batches:
            for t in chunks(part.column(1), 4 << 20):
                found, at = tokens.encode(t)
                total += len(found) + len(at) - 1
                top = max(top, int(found.max(initial=0)))
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (TaskContext.get().partitionId(), -(-total // length), top)], names=["part", "many", "top"])

    counted = written(rows.mapInArrow(count, "part long, many long, top long"), "sequence-counts").orderBy("part").toArrow().to_pydict()
    before = dict(zip(counted["part"], zip(np.cumsum([0, *counted["many"]]).tolist(), counted["many"])))
    size, width = sum(counted["many"]), "<u2" if max(counted["top"], default=0) < 1 << 16 else "<u4"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, many = before[TaskContext.get().partitionId()]
        done, ids, names, kind = 0, [], [], None

        def batch() -> pa.RecordBatch:
            slots = permute(first + np.arange(done - len(ids), done), size, key)
            return pa.RecordBatch.from_arrays([pa.array(slots // slots_per_shard), pa.array(slots), pa.array(ids, pa.binary()), pa.array(names, id_list)],
                                              names=["shard", "slot", "ids", "documents"])

        for sequence, inside in _sequences(batches, Tokens(held.value), length):
            ids.append(sequence.astype(width).tobytes())
            names.append(inside)
            done += 1
            if len(ids) == 2000:
                yield batch()
                ids, names = [], []
        if done != many:
            raise RuntimeError("the documents were split differently when they were counted; run the job again")
        if ids:
            yield batch()

    id_list = pa.list_(pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, part in _by_shard(batches):
            table = pa.Table.from_batches(part)
            path = f"{folder}/shard-{shard:06d}.npy"
            ids = table["ids"].to_pylist()
            save_array(path, np.frombuffer(b"".join(ids), width).reshape(len(ids), length))
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [table["slot"].combine_chunks(), table["shard"].combine_chunks(), pa.array([path] * n), pa.array(np.arange(n)),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64()), table["documents"].combine_chunks()],
                names=["slot", "shard", "path", "row", "ids_crc32", "documents"])

    placed = rows.mapInArrow(place, f"shard long, slot long, ids binary, documents array<{kind}>")
    # a shard is a range of slots already, so its rows need no sampling to find range borders
    shards = max(1, -(-size // slots_per_shard))
    return written(placed.repartition(shards, "shard").sortWithinPartitions("slot")
                   .mapInArrow(write, f"slot long, shard long, path string, row long, ids_crc32 long, documents array<{kind}>"), "training-order")


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Gather the sorted rows of one shard at a time; a shard's size is fixed."""
    shard, part = None, []
    for rows in batches:
        numbers = rows.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(rows)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo and numbers[lo] != shard:
                if part:
                    yield shard, part
                shard, part = int(numbers[lo]), []
            if hi > lo:
                part.append(rows.slice(lo, hi - lo))
    if part:
        yield shard, part


def read_slots(folder: str, first: int, count: int, slots_per_shard: int = SLOTS_PER_SHARD) -> Iterator[np.ndarray]:
    """The sequences of slots ``first`` onwards, for a reader that starts or resumes there."""
    while count > 0:
        rows = map_array(f"{folder}/shard-{first // slots_per_shard:06d}.npy")
        lo = first % slots_per_shard
        part = rows[lo:lo + count]
        if not len(part):
            return
        yield from part
        first, count = first + len(part), count - len(part)
