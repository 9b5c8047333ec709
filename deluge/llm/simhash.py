"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A fingerprint summarises the shingles of a text in 64 bits; texts whose
fingerprints differ in few bits are near copies.  To find all such pairs
without comparing everything, a fingerprint is cut into three segments of
at most 23 bits.  Of four differing bits, two of the segments together hold
at most two.  In the perfect Golay code every 23-bit word lies within three
bits of exactly one codeword, so words one or two bits apart have a common
codeword within four bits.  Pairs of segments therefore get keys from the
numbers of nearby codewords such that any two linked fingerprints share a
key; candidates are then verified bit by bit.

Equal fingerprints are joined before anything is compared.  Inside a key
only links that connect something new are reported, not all pairs, and a
key with very many fingerprints is split into blocks compared two by two in
separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.components import components
from deluge.llm.corpus import whole_groups, written
from deluge.llm.textscan import byte_texts

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 2000  # fingerprints of one key compared in one group
_GENERATOR = 0b101011100011  # of the [23, 12] Golay code
_SEGMENT = (1 << 23) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z count as lower case and white space as one blank.  A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()  # bytes: only ASCII letters change, only ASCII white space splits
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    found = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(found), 1 << 16):
        ones += np.unpackbits(found[lo:lo + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(found), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and ``print``, the fingerprint as a signed long, of every whole text; null texts have no words."""
    kind = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = np.array([fingerprint(x, shingle_words) for x in byte_texts(rows.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found.view(np.int64))], names=[id_column, "print"])

    return documents.select(id_column, text_column).mapInArrow(scan, f"`{id_column}` {kind}, print long")


def _codewords() -> np.ndarray:
    """For each remainder, the bits to flip to reach the nearest codeword and, if that takes three, the five next ones.

    Missing entries repeat the first.
    """
    remainder = []
    for k in range(23):
        r = 1 << k
        for shift in range(k - 11, -1, -1):
            if r >> (shift + 11) & 1:
                r ^= _GENERATOR << shift
        remainder.append(r)
    near: list[list[int]] = [[] for _ in range(2048)]
    for flips in range(5):
        for bits in combinations(range(23), flips):
            r = 0
            for k in bits:
                r ^= remainder[k]
            near[r].append(sum(1 << k for k in bits))
    return np.array([(x + [x[0]] * 6)[:6] for x in near], np.int64), np.array(remainder, np.int64)


_FLIPS, _REMAINDER = _codewords()


def _near(segment: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within three bits (first) and four bits (the rest) of each 23-bit word."""
    r = np.zeros(len(segment), np.int64)
    for k in range(23):
        r ^= np.where(segment >> k & 1, _REMAINDER[k], 0)
    return (segment[:, None] ^ _FLIPS[r]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys such that prints at most four bits apart share a key."""
    u = prints.view(np.uint64)
    near = [_near((u >> np.uint64(s) & np.uint64(_SEGMENT)).astype(np.int64)) for s in (0, 23, 46)]
    found = []
    for k, (a, b) in enumerate(combinations(near, 2)):
        found += [k << 24 | a[:, :1] << 12 | b, k << 24 | a[:, 1:] << 12 | b[:, :1]]
    key = np.sort(np.concatenate(found, axis=1), axis=1)
    new = np.concatenate([np.ones((len(key), 1), bool), key[:, 1:] != key[:, :-1]], axis=1)
    return np.nonzero(new)[0], key[new]


def _connect(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is linked inside one group, walking outwards from each print."""
    left, found = prints, []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            close = np.bitwise_count(left ^ at) <= max_bits
            if close.any():
                new = left[close]
                found.append((np.full(len(new), at), new))
                front.extend(new)
                left = left[~close]
    return found


def link_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal ``group`` (sorted): small groups pair by pair, large ones by walking."""
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    size = np.diff(edge)
    found = []
    for lo, n in zip(edge[:-1][size > 32], size[size > 32]):
        found += _connect(prints[lo:lo + n], max_bits)
    few = np.repeat((size > 1) & (size <= 32), size)
    group, prints = group[few], prints[few]
    for lag in range(1, 32):
        same = group[lag:] == group[:-lag]
        if not same.any():
            break
        a, b = prints[:-lag][same], prints[lag:][same]
        close = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[close], b[close]))
    return tuple(np.concatenate([x[k] for x in found] or [prints[:0]]) for k in (0, 1))


def links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``print`` at most ``max_bits`` (up to 4) apart."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints at most 4 bits apart")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = rows.column(0).to_numpy(zero_copy_only=False)
            for lo in range(0, len(values), 20_000):
                row, key = keys(values[lo:lo + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(values[lo:lo + 20_000][row])], names=["key", "print"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            a, b = link_groups(part.column(0).to_numpy(), part.column(1).to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    rows = written(prints.select("print").distinct().mapInArrow(spread, "key int, print long"), "golay-keys")
    sizes = rows.groupBy("key").count().where("count > 1")
    large = written(sizes.where(F.col("count") > block).select("key", F.ceil(F.col("count") / block).cast("long").alias("blocks")), "golay-keys")
    tasks = F.col("key").cast("long")
    even = rows.join(large, "key", "left_anti").select(tasks.alias("group"), "print")
    # a block meets every block of its key, itself included, in a group of its own
    mine = F.pmod(F.xxhash64("print", F.lit("block")), F.col("blocks"))
    pairs = rows.join(large, "key").select("key", "print", "blocks", mine.alias("mine")).select(
        "key", "print", "blocks", "mine", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    hot = pairs.select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("group"), "print")
    return (even.union(hot).repartition("group").sortWithinPartitions("group", "print")
            .mapInArrow(connect, "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    The component is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own id included.  Ids are
    whole numbers.  Rows with a null text or no words share fingerprint 0; a
    null id never names a component unless all ids of it are null.
    """
    prints = written(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    first = written(prints.groupBy("print").agg(F.min(id_column).cast("long").alias("first")).where("first is not null"), "fingerprints")
    found = links(prints, max_bits).distinct()
    ends = (found.join(first.withColumnsRenamed({"print": "a", "first": "from"}), "a")
            .join(first.withColumnsRenamed({"print": "b", "first": "to"}), "b").select(F.col("from").alias("a"), F.col("to").alias("b")))
    roots = components(ends)
    named = first.join(roots, first["first"] == roots["node"], "left").select("print", F.coalesce("root", "first").alias("component_id"))
    return prints.join(named, "print", "left").select(
        id_column, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
