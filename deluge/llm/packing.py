"""Pack tokenised documents into training sequences of fixed length with little padding.

A document's ids fill whole sequences first; what remains is placed online
by the sum-of-squares rule: of all partly filled sequences and an empty
one, take the fill level whose use leaves the smallest sum of squared
counts of sequences per level.  Levels thus stay evenly in use, and a
fitting gap tends to exist for what comes next.  When a partition ends, the
sequences still open are poured together, so that it leaves one unfilled
sequence at most.

Every partition of the input is packed on its own, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from deluge.llm.textscan import chunks
from deluge.llm.tokens import Tokens, vocabulary

LENGTH = 1024
END_ID = 0
_FIELDS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Levels:
    """Partly filled sequences by fill level, and the pieces they hold."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def place(self, piece: tuple, size: int) -> list[tuple] | None:
        """Put a piece (its size below the sequence length) where the rule says; returns a sequence that became full."""
        n = self.count
        # using level h changes the sum of squares by 2 n[h + size] - 2 n[h] and a constant; a full sequence counts as 0
        cost = 2 * n[size:] - 2 * n[:self.length + 1 - size] + 2
        cost[-1] -= 2 * n[self.length] + 1
        cost[0] -= 1
        cost[1:][n[1:self.length + 1 - size] == 0] = np.iinfo(np.int64).max
        level = int(cost.argmin())
        held = self.open[level].pop() if level else []
        n[level] -= level > 0
        held.append(piece)
        if level + size == self.length:
            return held
        n[level + size] += 1
        self.open.setdefault(level + size, []).append(held)
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of all open sequences, fullest first."""
        for level in sorted(self.open, reverse=True):
            for held in self.open[level]:
                yield from held


def pack_texts(texts: Iterator[tuple[object, np.ndarray]], length: int = LENGTH) -> Iterator[list[tuple[object, int, np.ndarray, int]]]:
    """Sequences, each a list of pieces (document, start, ids, the document's ids), from (document, ids)."""
    levels = Levels(length)
    for document, ids in texts:
        whole = len(ids) // length * length
        for lo in range(0, whole, length):
            yield [(document, lo, ids[lo:lo + length], len(ids))]
        if whole < len(ids):
            full = levels.place((document, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
            if full:
                yield full
    held, room = [], length
    for document, start, ids, total in levels.rest():
        while len(ids):
            part = ids[:room]
            held.append((document, start, part, total))
            start, ids, room = start + len(part), ids[len(part):], room - len(part)
            if not room:
                yield held
                held, room = [], length
    if held:
        yield held


def pack(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
         end_id: int = END_ID, tokenizer: bytes | None = None) -> DataFrame:
    """One row per piece of a document: where it begins, its length and checksum, and its sequence and place there.

    Each document's ids are followed by ``end_id``, so a null or empty text
    still takes one place.  ``tokenizer`` holds the bytes of a tokenizer
    file.  Sequence ids are unique, not consecutive across partitions.
    Repeated rows are packed as often as they occur.
    """
    held = documents.sparkSession.sparkContext.broadcast(tokenizer or vocabulary())
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(held.value)
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        id_type = None

        def texts() -> Iterator[tuple[object, np.ndarray]]:
            nonlocal id_type
            for rows in batches:
                id_type = rows.column(0).type
                names = rows.column(0).to_pylist()
                for t in chunks(rows.column(1)):
                    ids, at = tokens.encode(t)
                    for k in range(t.hi - t.lo):
                        yield names[t.lo + k], np.append(ids[at[k]:at[k + 1]], np.uint32(end_id))

        def flush(out: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:]]], names=[id_column, *_FIELDS])

        out = []
        for k, pieces in enumerate(pack_texts(texts(), length)):
            offset = 0
            for document, start, ids, total in pieces:
                out.append((document, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, first + k, offset))
                offset += len(ids)
            if len(out) >= 10_000:
                yield flush(out)
                out = []
        if out:
            yield flush(out)

    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, {', '.join(f'{n} long' for n in _FIELDS)}")
