"""Remove lines that repeat or nearly repeat an earlier line anywhere in the corpus.

Lines are compared as sets of words.  Two sets with a Jaccard similarity of
t or more share a word among the first few of each when all words follow
one order, so only those few are joined, and ordering words from rare to
frequent keeps the joined lists short.  The lengths of the sets and the
places of the shared word bound the overlap and drop most candidates; what
is left is verified on the whole lines.

The order needs no exact counts, only the same value for a word everywhere:
words are counted in a table of fixed size.  Lines with equal word sets are
one entry in the join, so that thousands of copies cost no more than one.
One similar earlier line is enough, so each line is first held against the
candidate that seems closest, then, if that fails, against its others.  A
large group of similar lines gives each only its few earliest candidates;
lines that these do not settle meet all the rest.

Whole texts are never shuffled.  The texts are read three times in the same
partitions, and lists of line numbers are stored by the partition whose
texts they concern, so that each task reads only its own list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deluge.llm.corpus import new_folder, passing_folder, small_side, whole_groups, written
from deluge.llm.files import read_rows
from deluge.llm.textscan import Texts, chunks, mix

SIMILARITY = 0.8
RARITY_BITS = 22  # slots of the table that counts words
_SLICES = 64  # in which the table is summed
_WORD_BITS = 43  # 5 for the class of rarity, 38 of the word's hash
_BLOCK_BITS = 20  # lines that share a word are compared in blocks of at most two to this power


def rarity(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """A class per slot of word hashes: the bits of how often its words occur in the corpus, 31 at most.

    Class 1 thus holds words that occur once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.uint32)
        for rows in batches:
            for t in chunks(rows.column(0)):
                start, end, _ = t.words()
                slot, n = np.unique(_slot(t.hasher()(start, end)), return_counts=True)
                total[slot] = np.minimum(total[slot] + n, (1 << 31) - 1)
        parts = [x.tobytes() for x in total.reshape(_SLICES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << RARITY_BITS) // _SLICES, np.int64)
        for part in table["counts"]:
            total += np.frombuffer(part.as_buffer(), np.uint32)
        return pa.table({"slice": table["slice"][:1], "classes": [np.minimum(np.ceil(np.log2(total + 1)), 31).astype(np.uint8).tobytes()]})

    found = documents.select(text_column).mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, classes binary")
    parts = {k: x for k, x in found.toArrow().to_pandas().itertuples(index=False)}
    return np.concatenate([np.frombuffer(parts.get(k, bytes((1 << RARITY_BITS) // _SLICES)), np.uint8) for k in range(_SLICES)])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def line_sets(t: Texts, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with a word: its text, its number there, and the index of its first entry in the word values.

    The last array holds each line's distinct words as values in rarity order.
    """
    start, end, _ = t.words()
    hashes = t.hasher()(start, end)
    line_start, _, first = t.lines()
    line = np.searchsorted(line_start, start, side="right") - 1
    used, dense = np.unique(line, return_inverse=True)
    value = classes[_slot(hashes)].astype(np.uint64) << np.uint64(38) | hashes & np.uint64((1 << 38) - 1)
    if len(used) < 1 << (64 - _WORD_BITS):
        packed = np.sort(dense.astype(np.uint64) << np.uint64(_WORD_BITS) | value)
        packed = packed[np.append(True, packed[1:] != packed[:-1])[:len(packed)]]
        dense, value = (packed >> np.uint64(_WORD_BITS)).astype(np.int64), packed & np.uint64((1 << _WORD_BITS) - 1)
    else:  # more lines in one text than fit beside a word
        order = np.lexsort((value, dense))
        dense, value = dense[order], value[order]
        new = np.append(True, (dense[1:] != dense[:-1]) | (value[1:] != value[:-1]))
        dense, value = dense[new], value[new]
    text = np.searchsorted(first, used, side="right") - 1
    return text, used - first[text], np.searchsorted(dense, np.arange(len(used) + 1)), value


def prefix_length(n: np.ndarray, similarity: float) -> np.ndarray:
    """How many of a set's first words must hold one in common with any set similar enough."""
    return n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1


def _lines(documents: DataFrame, classes, similarity: float) -> DataFrame:
    """Every line with a word: ``document``, ``line``, ``words`` (how many distinct), ``signature`` of the set, ``parity`` and ``parity2``, ``values``, its prefix, and ``part``, the partition it was read in.

    Each word turns one of the 128 bits of the two parities over, so two sets
    differ in at least as many words as their parities do in bits.  With half
    the bits many pairs of long lines pass that only share frequent words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for t in chunks(rows.column(1)):
                text, number, first, value = line_sets(t, classes.value)
                n = np.diff(first)
                if not len(n):
                    continue
                keep = prefix_length(n, similarity)
                total = np.cumsum(keep)
                at = np.arange(int(total[-1])) + np.repeat(first[:-1] - total + keep, keep)
                signature = mix(np.add.reduceat(mix(value + np.uint64(1)), first[:-1]) + n.astype(np.uint64))
                spot = mix(value)
                bit, half = np.uint64(1) << (spot & np.uint64(63)), spot >> np.uint64(6) & np.uint64(1)
                parity, parity2 = (np.bitwise_xor.reduceat(bit * x, first[:-1]).view(np.int64) for x in (half, np.uint64(1) - half))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(t.lo, t.hi - t.lo).take(pa.array(text)), pa.array(number.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(signature.view(np.int64)), pa.array(parity), pa.array(parity2), pa.ListArray.from_arrays(np.append(0, total).astype(np.int32), value[at].view(np.int64)),
                     pa.array(np.full(len(n), TaskContext.get().partitionId(), np.int32))],
                    names=["document", "line", "words", "signature", "parity", "parity2", "values", "part"])

    id_column, text_column = documents.columns
    kind = documents.schema[id_column].dataType.simpleString()
    return documents.mapInArrow(scan, f"document {kind}, line int, words int, signature long, parity long, parity2 long, values array<long>, part int")


def _same_partitions(documents: DataFrame) -> DataFrame:
    """The documents in a form whose partitions hold the same rows on every scan: those that come out of a shuffle are stored first."""
    shuffled = "Exchange" in documents._jdf.queryExecution().executedPlan().toString()
    return written(documents, "documents") if shuffled else documents


def _store_by_part(lines: DataFrame, parts: DataFrame, path: str) -> str:
    """Store the numbers of the given lines by document, in one folder for each partition that holds such a document."""
    numbers = lines.groupBy("document").agg(F.sort_array(F.collect_set("line")).alias("numbers"))
    numbers.join(parts, "document").repartition("part").write.partitionBy("part").parquet(path)
    return path


class PartNumbers:
    """The line numbers stored for the partition that the current task reads."""

    def __init__(self, path: str):
        rows = read_rows(f"{path}/part={TaskContext.get().partitionId()}")
        self._documents, self._numbers = (rows[c].combine_chunks() for c in ("document", "numbers")) if rows else (None, None)
        self._met = np.zeros(len(rows) if rows else 0, bool)

    def of(self, documents: pa.Array) -> pa.Array:
        """A list for each document, null where none is stored."""
        if self._documents is None:
            return pa.nulls(len(documents), pa.list_(pa.int32()))
        at = pc.index_in(documents, value_set=self._documents.cast(documents.type))
        self._met[at.drop_null().to_numpy()] = True
        return self._numbers.take(at)

    def finish(self) -> None:
        if not self._met.all():
            raise RuntimeError("the documents came in other partitions than when they were first read; store them before their lines are compared")


def _chosen_lines(documents: DataFrame, classes, path: str) -> DataFrame:
    """``document``, ``line`` and all word ``values`` of the lines stored by partition under ``path``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = PartNumbers(path)
        for rows in batches:
            numbers = stored.of(rows.column(0))
            rows, numbers = rows.filter(numbers.is_valid()), numbers.drop_null()
            for t in chunks(rows.column(1)):
                chosen = numbers.slice(t.lo, t.hi - t.lo)
                text, number = np.repeat(np.arange(len(chosen)), chosen.value_lengths().to_numpy()), chosen.flatten().to_numpy()
                start, end, first = t.lines()
                there = number < np.diff(first)[text]  # rows that share an id may have fewer lines
                text, number = text[there], number[there]
                line = first[text] + number
                used, _, at, value = line_sets(t.ranges(start[line], end[line]), classes.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(t.lo, t.hi - t.lo).take(pa.array(text[used])), pa.array(number[used].astype(np.int32)),
                     pa.ListArray.from_arrays(at.astype(np.int32), value.view(np.int64))], names=["document", "line", "values"])
        stored.finish()

    id_column, _ = documents.columns
    kind = documents.schema[id_column].dataType.simpleString()
    return documents.mapInArrow(scan, f"document {kind}, line int, values array<long>")


def _bits_apart(a: tuple, b: tuple) -> np.ndarray:
    """In how many bits the parities of two sets differ."""
    return sum(np.bitwise_count(x ^ y) for x, y in zip(a, b))


def _possible(a: tuple, b: tuple, similarity: float) -> np.ndarray:
    """Whether two sets sharing a word can be similar enough, each given by its size, that word's place, and its parities."""
    total = a[0] + b[0]
    return ((np.minimum(a[0], b[0]) >= similarity * np.maximum(a[0], b[0]) - 1e-9)
            & (np.minimum(a[0] - a[1], b[0] - b[1]) >= similarity / (1 + similarity) * total - 1e-9)
            & (_bits_apart(a[2:], b[2:]) <= (1 - similarity) / (1 + similarity) * total + 1e-9))


def candidates(group: np.ndarray, sets: tuple, similarity: float, large: int = 64, most: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a row and a row before it in its group that may be similar, and whether the row has more.

    A group of up to ``large`` rows gives all its pairs; in a larger one each
    row gives only the first ``most`` rows it may be similar to.

    Most pairs are too different in size or parity for any similar pair, which
    whole numbers tell; only the others are held against the exact bounds.
    """
    parities = sets[2:]
    size = sets[0].astype(np.int32)
    least = np.ceil(similarity * size - 1e-9).astype(np.int32)  # the size of the smallest similar set
    limit = np.minimum((1 - similarity) / similarity * size + 1e-6, 64 * len(parities)).astype(np.uint8)

    def possible(row: np.ndarray, other: np.ndarray) -> np.ndarray:
        return _possible(tuple(x[row] for x in sets), tuple(x[other] for x in sets), similarity)

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else np.zeros(1, int)
    count = np.diff(edge)
    for lo, rows in zip(edge[:-1][count > large], count[count > large]):
        step = max(1, min(256, (1 << 18) // rows))
        for at in range(lo, lo + rows, step):
            mine = np.arange(at, min(at + step, lo + rows))
            theirs = slice(lo, mine[-1] + 1)
            close = (size[theirs] >= least[mine, None]) & (size[mine, None] >= least[theirs]) & (np.arange(lo, mine[-1] + 1) < mine[:, None])
            close &= _bits_apart([x[mine, None] for x in parities], [x[theirs] for x in parities]) <= limit[mine, None]
            dense = 8 * np.count_nonzero(close) > close.size
            if dense:
                close &= possible((mine, None), (None, theirs))
            row, other = np.divmod(np.flatnonzero(close), close.shape[1])
            if not len(row):
                continue
            if not dense:
                close = possible(mine[row], lo + other)
                row, other = row[close], other[close]
            many = np.bincount(row, minlength=len(mine))
            early = np.arange(len(row)) - (np.cumsum(many) - many)[row] < most
            row, other = row[early], other[early]
            found.append((mine[row], lo + other, many[row] > most))
    few = np.flatnonzero(np.repeat((count > 1) & (count <= large), count))
    for lag in range(1, large):
        few = few[few >= lag]
        few = few[group[few] == group[few - lag]]
        if not len(few):
            break
        close = few[(size[few] >= least[few - lag]) & (size[few - lag] >= least[few])]
        close = close[possible(close, close - lag)]
        found.append((close, close - lag, np.zeros(len(close), bool)))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``document`` and ``line`` (from 0) of every line with an earlier line at least ``similarity`` alike.

    The second result holds each ``document`` with the ``part``, or
    partition of ``documents``, in which it was read.

    Earlier means a smaller document id, or a smaller line number in the
    same document; an earlier line counts even if it is removed itself.
    The results read steps stored in ``folder``, by default a new one.
    """
    folder = folder or new_folder(documents.sparkSession, "line-dedup")
    rows = documents.select(id_column, text_column)
    kind = documents.schema[id_column].dataType.simpleString()
    classes = rows.sparkSession.sparkContext.broadcast(rarity(rows, text_column))
    lines = written(_lines(rows, classes, similarity), "lines", folder)
    parts = written(lines.select("document", "part").distinct(), "parts", folder)
    first = F.min(F.struct("document", "line", "words", "parity", "parity2", "values")).alias("first")
    sets = written(lines.groupBy("signature").agg(first).select("signature", "first.*"), "line-sets", folder)
    entry = f"value long, document {kind}, line int, words int, at int, parity long, parity2 long"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per line and word of its prefix; very frequent words get a row per pair of blocks."""
        for part in batches:
            n = part.column(2).to_numpy()
            values = part.column(5)
            size = np.diff(values.offsets.to_numpy())
            row = np.repeat(np.arange(len(part)), size)
            at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            value = values.flatten().to_numpy().view(np.uint64)
            rank = (value >> np.uint64(38)).astype(np.int64)
            # a word that occurs once joins nothing, nor does a set too small to differ and still be similar
            keep = (rank > 1) & (n[row] + 1 >= 1 / (1 - similarity) - 1e-9)
            row, at, value, rank = row[keep], at[keep], value[keep], rank[keep]
            blocks = 1 << np.maximum(rank - _BLOCK_BITS, 0)
            again = np.repeat(np.arange(len(row)), blocks)
            other = np.arange(len(again)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            mine = (mix(part.column(3).to_numpy().view(np.uint64)[row]) % blocks.astype(np.uint64)).astype(np.int64)[again]
            split = blocks[again] > 1
            group = np.where(split, mix(value[again] + mix((np.minimum(mine, other) << 20 | np.maximum(mine, other)).astype(np.uint64))), value[again])
            taken = pa.array(row[again])
            yield pa.RecordBatch.from_arrays([pa.array(group.view(np.int64)), part.column(0).take(taken), part.column(1).take(taken), part.column(2).take(taken),
                                              pa.array(at[again].astype(np.int32)), part.column(3).take(taken), part.column(4).take(taken)],
                                             names=["value", "document", "line", "words", "at", "parity", "parity2"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            same = np.diff(part.column(0).to_numpy()) == 0
            part = part.filter(pa.array(np.append(same, False) | np.append(False, same)))
            document = pc.rank(part.column(1), null_placement="at_start", tiebreaker="dense").to_numpy()
            part = part.take(pa.array(np.lexsort((part.column(2).to_numpy(), document, part.column(0).to_numpy()))))
            group = part.column(0).to_numpy()
            words, at, *parity = (part.column(k).to_numpy() for k in range(3, 7))
            parity = [x.view(np.uint64) for x in parity]
            mine, theirs, more = candidates(group, (words.astype(np.int64), at.astype(np.int64), *parity), similarity)
            apart = pa.array(_bits_apart([x[mine] for x in parity], [x[theirs] for x in parity]).astype(np.int32))
            mine, theirs, more = map(pa.array, (mine, theirs, more))
            yield pa.RecordBatch.from_arrays([part.column(0).take(mine), part.column(1).take(mine), part.column(2).take(mine), part.column(1).take(theirs), part.column(2).take(theirs),
                                              apart, more], names=["value", "document", "line", "from_document", "from_line", "apart", "more"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The lines of those pairs whose whole word sets are similar enough."""
        needed = pairs.select("document", "line").union(pairs.select("from_document", "from_line"))
        chosen = _store_by_part(needed, parts, f"{folder}/{uuid.uuid4().hex}")
        whole = _chosen_lines(rows, classes, chosen).dropDuplicates(["document", "line"])  # shuffled once for both sides
        theirs = whole.select(F.col("document").alias("from_document"), F.col("line").alias("from_line"), F.col("values").alias("theirs"))
        shared = F.size(F.array_intersect("values", "theirs"))
        return written(pairs.join(whole, ["document", "line"]).join(theirs, ["from_document", "from_line"])
                       .where(shared >= similarity * (F.size("values") + F.size("theirs") - shared) - 1e-9).select("document", "line").distinct(), "similar-lines", folder)

    entries = sets.select("document", "line", "words", "parity", "parity2", "values").mapInArrow(spread, entry)
    found = written(entries.repartition("value").sortWithinPartitions("value")
                    .mapInArrow(compare, f"value long, document {kind}, line int, from_document {kind}, from_line int, apart int, more boolean"), "line-pairs", folder)
    place = ["document", "line"]
    pair = [*place, "from_document", "from_line"]
    closest = written(found.groupBy(*place).agg(F.min(F.struct("apart", "from_document", "from_line")).alias("closest")).select(*place, "closest.*").drop("apart"), "line-pairs", folder)
    settled = confirmed(closest)
    others = written(found.join(settled, place, "left_anti").select(*pair).distinct().join(closest, pair, "left_anti"), "line-pairs", folder)
    if not others.isEmpty():
        settled = settled.union(confirmed(others))
    left = written(found.where("more").join(settled, place, "left_anti").select("value", *place).distinct(), "line-pairs", folder)
    if left.isEmpty():
        similar = settled
    else:
        held = written(entries.join(small_side(left.select("value").distinct()), "value", "left_semi"), "word-lines", folder)
        mine = held.join(left, ["value", *place], "left_semi").alias("a")
        total = F.col("a.words") + F.col("b.words")
        apart = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) + F.bit_count(F.col("a.parity2").bitwiseXOR(F.col("b.parity2")))
        pairs = (mine.join(held.alias("b"), F.col("a.value") == F.col("b.value"))
                 .where(F.struct("b.document", "b.line") < F.struct("a.document", "a.line"))
                 .where(F.least("a.words", "b.words") >= similarity * F.greatest("a.words", "b.words") - 1e-9)
                 .where(apart <= (1 - similarity) / (1 + similarity) * total + 1e-9)
                 .select("a.document", "a.line", F.col("b.document").alias("from_document"), F.col("b.line").alias("from_line")).distinct())
        similar = settled.union(confirmed(written(pairs, "line-pairs", folder)))
    matched = sets.join(similar.withColumn("matched", F.lit(True)), place, "left").select("signature", F.struct(*place).alias("first"), "matched")
    removed = lines.select(*place, "signature").join(matched, "signature").where(F.col("matched") | (F.struct(*place) != F.col("first"))).select(*place)
    return removed, parts


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents with their repeated lines taken out, and ``removed_lines``, the numbers of those lines.

    Every document stays, with all its columns; one whose lines all occur
    earlier is left with an empty text.  Lines without a word stay.  Null and
    empty texts are unchanged.  Rows that share an id count as one document;
    rows without an id keep all their lines.  A column that is already named
    ``removed_lines`` is replaced.
    """
    spark = documents.sparkSession
    documents = _same_partitions(documents.drop("removed_lines"))
    with passing_folder(spark, "line-dedup") as folder:
        removed, parts = repeated_lines(documents, id_column, text_column, similarity, folder)
        path = _store_by_part(removed, parts, new_folder(spark, "removed-lines"))
    at = documents.columns.index(id_column)

    def add_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = PartNumbers(path)
        for rows in batches:
            yield pa.RecordBatch.from_arrays([*rows.columns, stored.of(rows.column(at))], names=[*rows.schema.names, "removed_lines"])
        stored.finish()

    text = F.array_join(F.filter(F.split(F.col(text_column), "\n", -1), lambda x, i: ~F.array_contains("removed_lines", i)), "\n")
    return (documents.mapInArrow(add_numbers, T.StructType([*documents.schema.fields, T.StructField("removed_lines", T.ArrayType(T.IntegerType()))]))
            .withColumn(text_column, F.when(F.col("removed_lines").isNull(), F.col(text_column)).otherwise(text))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>"))))
