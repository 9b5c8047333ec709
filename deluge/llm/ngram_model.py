"""Interpolated modified Kneser-Ney model of word sequences, counted in Spark and read by memory-mapping.

Words are counted first; their sorted hashes, split into files by leading
bits, give every word a number.  Sequences of ``order`` numbers are then
counted, and from the distinct ones follow the counts of all shorter ones.
Counts leave the tasks as packed sorted arrays per bucket, meet their like
in a shuffle, and are written as sorted arrays to shared storage, where
workers map them and look up whole batches of texts at once.  A very
frequent word or pair spreads over all buckets, as sequences are dealt by a
hash of all their words.  What the counts of one length leave for the next
shorter one is stored and then counted part by part, so that the disk never
holds the shuffles of two lengths.

A text is its lower-case words and one end.  The probability of a token
given those before it is its discounted count there, plus the discounted
mass times its probability given one token less; the last of these is that
of meeting the token in any new surrounding, which in turn reserves mass for
tokens never seen.  A shorter sequence counts once for each token met before
it; one that begins a text has none before it and counts as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import new_folder, passing_folder, removed, shuffles_removed, written
from deluge.llm.files import map_array, save_array
from deluge.llm.textscan import Texts, chunks, mix, sums
from deluge.session import path_exists

WORD_BITS = 6  # words lie in 2**6 files by the leading bits of their hash
ORDER = 3  # words in the longest sequences
TOKENS_PER_BUCKET = 1_000_000  # for each bucket of sequences
PARTS = 4  # in which the rest for shorter sequences is counted
_BATCH = 1_500_000  # entries a task gathers before it packs them
_END, _START = np.uint64(1), np.uint64(2)  # hashes of the end of a text and of what comes before its first word
_NONE = 0xFFFFFFFF  # number of what lies before the start of a text
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HEAD = 256  # bytes before the columns of a stored table
_PACKED = "bucket long, keys binary, values binary"


def _tokens(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and the index of each text's first token."""
    t = t.lowered()
    start, end, first = t.words()
    return np.insert(t.hasher()(start, end), first[1:], _END), first + np.arange(len(first))


def _before(tokens: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """The token before each one; ``start`` for a text's first."""
    before = np.roll(tokens, 1)
    before[first[:-1]] = start
    return before


def _sequences(numbers: np.ndarray, first: np.ndarray, start: int, order: int) -> np.ndarray:
    """A row for each token: the numbers of the ``order`` - 1 tokens before it, and its own."""
    columns = [numbers]
    for k in range(order - 1):
        columns.append(_before(columns[-1], first, _NONE if k else start))
    return np.stack(columns[::-1], axis=1)


def _keys(sequences: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row of numbers: the numbers themselves for up to two, else a hash."""
    key = sequences[:, 0].astype(np.uint64)
    for k in range(1, sequences.shape[1]):
        key = (key << np.uint64(32) if k == 1 else mix(key) * _STEP) + sequences[:, k].astype(np.uint64)
    return key


def _planes(columns: np.ndarray) -> bytes:
    """Columns of numbers, one in each row, compressed with their bytes ordered by significance."""
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(-1, columns.dtype.itemsize).T.tobytes()
    return np.array([len(planes), columns.dtype.itemsize]).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _from_planes(data: bytes, width: int = 1) -> np.ndarray:
    length, size = np.frombuffer(data, np.int64, 2).tolist()
    planes = pa.decompress(memoryview(data)[16:], length, "zstd", asbytes=True)
    return np.array(np.frombuffer(planes, np.uint8).reshape(size, -1).T, order="C").view(f"u{size}").reshape(width, -1)


def _steps(keys: np.ndarray) -> np.ndarray:
    """Columns of keys, the first of which never falls and is given by its steps."""
    columns = np.array(keys.T, ndmin=2)
    columns[0, 1:] = np.diff(columns[0])
    return columns


def _from_steps(columns: np.ndarray) -> np.ndarray:
    columns[0] = np.cumsum(columns[0], dtype=columns.dtype)
    return columns


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and for each the sum of its rows of ``values``."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values[order], first, axis=0)


def _packed(bucket: np.ndarray, keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row per bucket with its keys, or rows of numbers, in the given rising order and their rows of values."""
    order = np.argsort(_narrow(bucket), kind="stable")
    bucket, keys, values = bucket[order], keys[order], values[order]
    edge = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    for lo, hi in zip(edge[:-1], edge[1:]):
        yield pa.RecordBatch.from_arrays([pa.array([int(bucket[lo])], pa.int64()), pa.array([_planes(_steps(keys[lo:hi]))], pa.binary()),
                                          pa.array([_planes(_narrow(values[lo:hi].T))], pa.binary())], names=["bucket", "keys", "values"])


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a bucket with their summed counts, from the rows of all tasks."""
    keys = [_from_steps(_from_planes(x))[0] for x in table["keys"].to_pylist()]
    counts = [_from_planes(x).T for x in table["values"].to_pylist()]
    return _summed(np.concatenate(keys), np.concatenate(counts, dtype=np.int64))


def _distinct(sequences: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of the distinct rows of numbers, those rows, and the sums of their rows of ``values``."""
    keys = _keys(sequences)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], sequences[order[first]], np.add.reduceat(values[order], first, axis=0)


def _merged_sequences(table: pa.Table, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for sequences of ``length`` numbers with ``width`` values each."""
    sequences = [_from_steps(_from_planes(x, length)).T for x in table["keys"].to_pylist()]
    values = [_from_planes(x, width).T for x in table["values"].to_pylist()]
    return _distinct(np.concatenate(sequences), np.concatenate(values, dtype=np.int64))


def _packed_sequences(bucket: np.ndarray, sequences: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack rows of numbers ordered by their first two, which then compress well."""
    order = np.argsort(_keys(sequences[:, :2]))
    return _packed(bucket[order], sequences[order], values[order])


def _counted(texts: DataFrame, keys_of: Callable[[Texts], np.ndarray], pack: Callable[[np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Gather keys of all texts within each task, and count and pack them by bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in batches:
            for t in chunks(rows.column(0)):
                held.append(keys_of(t))
                size += len(held[-1])
                if size >= _BATCH:
                    yield from pack(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from pack(np.concatenate(held))

    return texts.mapInArrow(count, _PACKED)


class Words:
    """The stored words: numbers, counts and, once sequences are counted, what Kneser-Ney needs of each."""

    def __init__(self, folder: str, sizes: dict[int, int]):
        self.folder, self.first, total = folder, {}, 0
        for bucket in sorted(sizes):
            self.first[bucket] = total
            total += sizes[bucket]
        self.sizes, self.total = sizes, total
        self._maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_maps": {}}

    def array(self, name: str) -> np.ndarray:
        if name not in self._maps:
            self._maps[name] = map_array(f"{self.folder}/{name}.npy")
        return self._maps[name]

    def columns(self, name: str) -> list[np.ndarray]:
        """The columns that ``_together`` joined."""
        if name not in self._maps:
            held = map_array(f"{self.folder}/{name}.npy").view(np.ndarray)
            lengths, sizes = held[:_HEAD].view(np.int64).reshape(2, -1)
            starts = _HEAD + np.cumsum(np.append(0, -(-lengths * sizes // 8) * 8))
            self._maps[name] = [held[lo:lo + n * x].view(f"u{x}") for lo, n, x in zip(starts.tolist(), lengths.tolist(), sizes.tolist()) if x]
        return self._maps[name]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each of the sorted hashes, -1 for unknown words."""
        found = np.full(len(hashes), -1, np.int64)
        cuts = np.searchsorted(hashes >> np.uint64(64 - WORD_BITS), np.arange((1 << WORD_BITS) + 1))
        for bucket, size in self.sizes.items():
            part = hashes[cuts[bucket]:cuts[bucket + 1]]
            if len(part):
                there = self.array(f"words-{bucket}")
                at = np.minimum(np.searchsorted(there, part), size - 1)
                found[cuts[bucket]:cuts[bucket + 1]] = np.where(there[at] == part, self.first[bucket] + at, -1)
        return found

    def values(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Rows of a stored table for sorted numbers; zeros for -1."""
        width = self.array(f"{name}-{next(iter(self.sizes))}").shape[1] if self.sizes else 1
        found = np.zeros((len(numbers), width), np.int64)
        for bucket, size in self.sizes.items():
            lo, hi = np.searchsorted(numbers, [self.first[bucket], self.first[bucket] + size])
            if hi > lo:
                found[lo:hi] = self.array(f"{name}-{bucket}")[numbers[lo:hi] - self.first[bucket]]
        return found


@dataclass
class Model:
    """Where the counts lie, their totals, and the discounts for sequences of each length and for surroundings."""

    words: Words
    order: int
    buckets: int
    tokens: int
    vocabulary: int
    kinds_of_pairs: int
    discounts: dict[int, np.ndarray]
    word_discount: np.ndarray
    words_by_pairs: np.ndarray  # how many words occur in 1, 2, or more kinds of pairs

    def _stored(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """For sorted hashes of sequences: their count; as beginning of longer ones their count, and the kinds met once, twice, more often."""
        found = np.zeros((len(hashes), 5), np.int64)
        bucket, place = _places(hashes, self.buckets)
        cuts = np.searchsorted(bucket, np.arange(self.buckets + 1))
        for k in range(self.buckets):
            if cuts[k] < cuts[k + 1]:
                values = _looked_up(self.words.columns(f"sequences-{length}-{k}"), place[cuts[k]:cuts[k + 1]])
                found[cuts[k]:cuts[k + 1], :values.shape[1]] = values
        return found

    def probabilities(self, t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token its count in training and its probability; and the index of each text's first token."""
        tokens, first = _tokens(t)
        hashes, where = np.unique(np.append(tokens, _START), return_inverse=True)
        number = self.words.numbers(hashes)
        order = np.argsort(number, kind="stable")
        table = np.zeros((len(hashes), 6), np.int64)  # count, kinds of pairs it ends; as first of a pair: count, kinds seen once, twice, more
        table[order, :1] = self.words.values("counts", number[order])
        table[order, 1:] = self.words.values("stats", number[order])
        start, where = where[-1], where[:-1]
        sequences = _sequences(number[where], first, number[start], self.order)
        p = self._anew(table[:, 1])[where]
        context = table[_before(where, first, start), 2:]
        for length, discount in self.discounts.items():
            part = sequences[:, -length:]
            known = ((part >= 0) & (part != _NONE)).all(axis=1)
            keys, place = np.unique(mix(_keys(part[known])), return_inverse=True)
            stored = np.zeros((len(where), 5), np.int64)
            stored[known] = self._stored(length, keys)[place]
            count, total = stored[:, 0], context[:, 0]
            # summed by column: a matrix product would start threads of its own in every task
            spare = sum(context[:, k] * discount[k] for k in (1, 2, 3))
            p = np.where(total > 0, (count - discount[np.minimum(count, 3)] + spare * p) / np.maximum(total, 1), p)
            context = np.roll(stored[:, 1:], 1, axis=0)
            context[first[:-1]] = 0
        return table[where, 0], p, first

    def score(self, t: Texts) -> dict[str, np.ndarray]:
        """Per text: its tokens, how many are known, the base score and the model's log10 probability."""
        seen, p, first = self.probabilities(t)
        base = np.log10((seen + 1) / (self.tokens + self.vocabulary + 1))
        return {"n_tokens": np.diff(first), "n_known": sums((seen > 0).astype(np.int64), first),
                "base_score": sums(base, first), "score": sums(np.log10(p), first)}

    def _anew(self, kinds: np.ndarray) -> np.ndarray:
        """Probability of a token in a new surrounding, from the kinds of pairs it ends; some is left for unknown words."""
        if not self.kinds_of_pairs:
            return np.full(len(kinds), 1 / (self.vocabulary + 1))
        spare = self.words_by_pairs @ self.word_discount[1:]
        return (kinds - self.word_discount[np.minimum(kinds, 3)] + spare / (self.vocabulary + 1)) / self.kinds_of_pairs


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and more, from how many entries have counts 1 to 4; halves where those are too few."""
    one, two, three, four = (float(x) for x in n)
    if min(one, two, three, four) <= 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = one / (one + 2 * two)
    found = np.array([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
    return np.where((found > 0) & (found < [1, 1, 2, 3]), found, [0, 0.5, 0.75, 0.9])


def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash and its place there, of 64 bits; both rise with the hash, and no two hashes share them."""
    at = (hashes >> np.uint64(32)) * np.uint64(buckets)
    return (at >> np.uint64(32)).astype(np.int64), (at << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return _places(mix(keys), buckets)[0]


def _table(places: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Columns that hold distinct places and their rows of one or five values in few bytes.

    The leading 16 bits of a place are given by where their run starts.
    Small values share one number; rows with larger ones are kept apart.
    """
    order = np.argsort(places)
    places, values = places[order], values[order]
    starts = np.searchsorted(places >> np.uint64(48), np.arange((1 << 16) + 1, dtype=np.uint64))
    bits = _bits(values.shape[1])
    most = (1 << bits) - 1
    code = np.minimum(values, most) @ (1 << bits * np.arange(values.shape[1]))
    large = np.flatnonzero((values >= most).any(axis=1))
    full = (1 << bits * values.shape[1]) - 1
    code[large] = full
    return [starts.astype(np.uint32), (places >> np.uint64(16)).astype(np.uint32), places.astype(np.uint16), code.astype(np.min_scalar_type(full)),
            large.astype(np.uint32), *[_narrow(x) for x in values[large].T]]


def _bits(width: int) -> int:
    return 8 if width == 1 else 3


def _looked_up(table: list[np.ndarray], places: np.ndarray) -> np.ndarray:
    """The rows of values at the given places; zeros where there are none."""
    starts, high, low, code, large, *columns = table
    found = np.zeros((len(places), len(columns)), np.int64)
    if not len(high):
        return found
    run, rest = (places >> np.uint64(48)).astype(np.int64), places & np.uint64((1 << 48) - 1)
    lo, end = starts[run].astype(np.int64), starts[run + 1].astype(np.int64)

    def there(at: np.ndarray) -> np.ndarray:
        at = np.minimum(at, len(high) - 1)
        return high[at].astype(np.uint64) << np.uint64(16) | low[at]

    hi = end
    while (lo < hi).any():
        middle = (lo + hi) >> 1
        below = (lo < hi) & (there(middle) < rest)
        lo, hi = np.where(below, middle + 1, lo), np.where(below, hi, middle)
    met = np.flatnonzero((lo < end) & (there(lo) == rest))
    at, bits = lo[met], _bits(len(columns))
    value = code[at].astype(np.int64)
    found[met] = value[:, None] >> bits * np.arange(len(columns)) & (1 << bits) - 1
    rare = np.flatnonzero(value == (1 << bits * len(columns)) - 1)
    row = np.searchsorted(large, at[rare].astype(np.uint32))
    for j, column in enumerate(columns):
        found[met[rare], j] = column[row]
    return found


def _few(values: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5].tolist()


def train(documents: DataFrame, text_column: str = "text", order: int = ORDER) -> Model:
    """Count all texts and write the model, of sequences of up to ``order`` (at least 2) words, to shared storage."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = documents.sparkSession
    texts = documents.select(text_column)
    folder = new_folder(spark, "ngram-model")

    def leading(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)

    def pack_words(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(hashes, return_counts=True)
        return _packed(leading(keys), keys, n.astype(np.uint32)[:, None])

    def store_words(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys, n = _merged(table)
        save_array(f"{folder}/words-{bucket}.npy", keys)
        save_array(f"{folder}/counts-{bucket}.npy", _narrow(n))
        return pa.table({"bucket": [bucket], "size": [len(keys)], "tokens": [int(n.sum())]})

    # what stands before a text's first word gets a number like a word, and is taken out of the totals below
    with shuffles_removed(spark):
        found = written(_counted(texts, lambda t: np.append(_tokens(t)[0], _START), pack_words).groupBy("bucket")
                        .applyInArrow(store_words, "bucket long, size long, tokens long"), "ngram-sizes").toArrow().to_pydict()
    words = Words(folder, dict(zip(found["bucket"], found["size"])))
    marks = 0
    if words.total:
        if words.total >= _NONE:
            raise ValueError("too many distinct words for numbers of 32 bits")
        at = words.numbers(np.array([_START]))
        marks = int(words.values("counts", at)[0, 0])
    tokens = sum(found["tokens"]) - marks
    buckets = max(1, -(-tokens // TOKENS_PER_BUCKET))

    if not tokens:
        return Model(words, order, 0, 0, 0, 0, {}, np.zeros(4), np.zeros(3))
    filled = sorted(words.sizes)
    starts = np.array([words.first[b] for b in filled], np.uint64)

    def sequences(t: Texts) -> np.ndarray:
        tokens, first = _tokens(t)
        hashes, where = np.unique(np.append(tokens, _START), return_inverse=True)
        number = words.numbers(hashes).astype(np.uint32)[where]
        return _sequences(number[:-1], first, number[-1], order)

    def pack_sequences(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, found, n = _distinct(found, np.ones((len(found), 1), np.int64))
        return _packed_sequences(_bucket(keys, buckets), found, n)

    def store_sequences(length: int) -> Callable[[pa.Table], pa.Table]:
        def store(table: pa.Table) -> pa.Table:
            bucket = table["bucket"][0].as_py()
            keys, found, values = _merged_sequences(table, length, 1 if length == order else 5)
            whole = found[:, 0] != _NONE  # others are shorter ones that begin a text
            save_array(f"{folder}/sequences-{length}-{bucket}.npy", _together(_table(_places(mix(keys[whole]), buckets)[1], values[whole])))
            n = values[:, 0]
            shorter = np.zeros((len(n) + int(whole.sum()), 5), np.int64)
            shorter[:len(n), 0] = np.where(whole, 1, n)
            n = n[whole]
            shorter[len(shorter) - len(n):, 1:] = np.stack([n, n == 1, n == 2, n > 2], axis=1)
            keys, found, shorter = _distinct(np.concatenate([found[:, 1:], found[whole, :-1]]), shorter)
            to = _bucket(keys, buckets) if length > 2 else np.searchsorted(starts, keys, side="right") - 1
            return pa.concat_tables([pa.Table.from_batches(_packed_sequences(to, found, shorter)), totals(length, [len(n), *_few(n)])])
        return store

    def totals(length: int, values: list[int]) -> pa.Table:
        return pa.table({"bucket": pa.array([-length], pa.int64()), "keys": [b""], "values": [np.array(values, np.int64).tobytes()]})

    def store_stats(table: pa.Table) -> pa.Table:
        bucket = filled[table["bucket"][0].as_py()]
        number, _, values = _merged_sequences(table, 1, 5)
        dense = np.zeros((words.sizes[bucket], 5), np.int64)
        dense[number.astype(np.int64) - words.first[bucket]] = values
        save_array(f"{folder}/stats-{bucket}.npy", _narrow(dense))
        kinds = dense[:, 0]
        return totals(1, [int((kinds > 2).sum()), *_few(kinds)])

    with passing_folder(spark, "ngram-steps") as steps, shuffles_removed(spark):
        def step(rows: DataFrame, store: Callable[[pa.Table], pa.Table], length: int) -> None:
            part = F.when(F.col("bucket") < 0, -1).otherwise(F.col("bucket") % PARTS)
            (rows.groupBy("bucket").applyInArrow(store, _PACKED).withColumn("part", part)
             .write.mode("append").partitionBy("part").parquet(f"{steps}/{length}"))

        def left_by(length: int) -> Iterator[DataFrame]:
            for k in range(PARTS):
                path = f"{steps}/{length}/part={k}"
                if path_exists(spark, path):
                    yield spark.read.schema(_PACKED).parquet(path)
                    removed(spark, path)

        step(_counted(texts, sequences, pack_sequences), store_sequences(order), order)
        for length in range(order - 1, 0, -1):
            for rows in left_by(length + 1):
                step(rows, store_sequences(length) if length > 1 else store_stats, length)
        rows = spark.read.schema(_PACKED).parquet(*[f"{steps}/{length}/part=-1" for length in range(1, order + 1)]).toArrow()
    total = {length: np.zeros(5, np.int64) for length in range(1, order + 1)}
    for bucket, values in zip(rows["bucket"].to_pylist(), rows["values"].to_pylist()):
        total[-bucket] += np.frombuffer(values, np.int64)
    more, *kinds = total[1]
    return Model(words, order, buckets, tokens, words.total - 1, int(total[2][0]), {k: _discounts(total[k][1:]) for k in range(2, order + 1)},
                 _discounts(kinds), np.array([kinds[0], kinds[1], more]))


def _together(columns: list[np.ndarray]) -> np.ndarray:
    """Columns of whole numbers in one array of bytes, after their lengths and their numbers' sizes."""
    head = np.zeros((2, _HEAD // 16), np.int64)
    head[:, :len(columns)] = [[len(x) for x in columns], [x.dtype.itemsize for x in columns]]
    return np.concatenate([head.view(np.uint8).ravel(), *[np.pad(x.view(np.uint8), (0, -x.nbytes % 8)) for x in columns]])


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (those
    met in training), ``train_tokens``, ``base_score`` (log10 probability
    by single words with one added to each count), ``score`` (the model's)
    and ``perplexity`` per token.  A null or empty text is one end.  A model
    trained on nothing gives every token the same probability.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[id_column].dataType.simpleString()
    names = ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for t in chunks(rows.column(1)):
                found = held.value.score(t)
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(t.lo, t.hi - t.lo), *[pa.array(found[n]) for n in names]], names=[id_column, *names])

    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, n_known long, base_score double, score double").select(
        id_column, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
