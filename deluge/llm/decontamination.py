"""Find passages of a benchmark inside training documents, tolerating replaced words.

A spaced seed is a pattern of word positions that count and positions that
are ignored.  Hashing the counted words at every place of the benchmark and
of the documents finds places where both agree although words in between
were replaced.  At each such hit the benchmark item is laid over the
document.  It counts as found if enough of the whole item agrees, or if some
stretch of it agrees that is long enough by itself, as in a partial quotation.

Everything is written with column functions.  Document words are exploded
and looked up in the same pass over the text; only hits leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import written

SEEDS = ("110110100", "101001101", "111000011")  # 1: the word counts, 0: any word
MIN_OVERLAP = 0.6  # of an item's words must agree, or of a stretch's
MIN_WORDS = 9  # agreeing words that make a stretch long enough by itself
SHIFT = 2  # words added or left out at one place that do not hide an item
BROADCAST_HASHES = 1_000_000


def _words(text: str) -> Column:
    """Lower-case words of a text; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _whole(words: Column) -> Column:
    """Hash of all the words, apart from those of the seeds."""
    return F.xxhash64(F.lit(-1), words)


def _hits(texts: DataFrame, seeds: tuple[str, ...], lengths: tuple[int, ...] = ()) -> DataFrame:
    """Add ``place`` and ``hash`` for every place where a whole seed, or as many words as one of ``lengths``, fits into ``words``."""
    span = min([max(map(len, seeds)), *lengths])  # a seed that leaves the text has fewer words to hash and meets nothing
    hashes = [F.xxhash64(F.lit(k), *[F.get("words", F.col("place") + i) for i, c in enumerate(seed) if c == "1"]) for k, seed in enumerate(seeds)]
    hashes += [_whole(F.slice("words", F.col("place") + 1, n)) for n in lengths]
    placed = texts.select("*", F.posexplode("words").alias("place", "word")).drop("word").where(F.col("place") <= F.size("words") - span)
    return placed.select("*", F.explode(F.array(*hashes)).alias("hash"))


def _longest(agree: Column, share: float) -> Column:
    """Agreeing words in the best stretch: the one with the largest surplus of them over ``share`` of its words."""
    def step(s: Column, same: Column) -> Column:
        on = s["surplus"] > 0
        surplus = F.when(on, s["surplus"]).otherwise(0.0) + same.cast("double") - F.lit(float(share))
        words = F.when(on, s["words"]).otherwise(0) + same.cast("int")
        more = surplus > s["best"]
        return F.struct(surplus.alias("surplus"), words.alias("words"), F.when(more, surplus).otherwise(s["best"]).alias("best"),
                        F.when(more, words).otherwise(s["longest"]).alias("longest"))

    none = F.struct(F.lit(0.0).alias("surplus"), F.lit(0).alias("words"), F.lit(0.0).alias("best"), F.lit(0).alias("longest"))
    return F.aggregate(agree, none, step, lambda s: s["longest"])


def _joined(left: Column, right: Column) -> Column:
    """The most words that agree if the item follows ``left`` up to some word and ``right`` from there on."""
    def step(s: Column, both: Column) -> Column:
        before = s["before"] + both["left"].cast("int")
        # the best so far goes on along the right, or the change comes after this word
        return F.struct(before.alias("before"), F.greatest(s["best"] + both["right"].cast("int"), before).alias("best"))

    pairs = F.zip_with(left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("before"), F.lit(0).alias("best")), step, lambda s: s["best"])


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text", seeds: tuple[str, ...] = SEEDS,
                 min_overlap: float = MIN_OVERLAP, min_words: int = MIN_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item found in it.

    An item is found if ``min_overlap`` of its words agree, where up to
    ``SHIFT`` words may be added or left out at one place, or if a stretch of
    it with ``min_words`` agreeing words does.  Returns the document's id, the
    item's id, ``overlap`` (the share of the item's words that agree),
    ``matched`` (agreeing words in the best stretch) and ``place`` (the
    document's word where the item begins, negative if its beginning is cut
    off) and ``item_words`` (the item's length).  An item shorter than a seed
    is found only where all its words follow each other unchanged; whether so
    short a match means anything is for the caller to judge by its length.
    Null and empty texts match nothing; repeated documents with one id give
    one pair.
    """
    span = max(map(len, seeds))
    items = written(benchmark.select(F.col(item_column).alias("item"), _words(item_text).alias("words")).where(F.size("words") > 0), "benchmark")
    short = items.where(F.size("words") < span)
    lengths = tuple(sorted(r.n for r in short.select(F.size("words").alias("n")).distinct().collect()))
    places = _hits(items.where(F.size("words") >= span), seeds).unionByName(short.select("*", F.lit(0).alias("place"), _whole(F.col("words")).alias("hash")))
    hashes = written(places.select("hash", "item", F.col("place").alias("at"), F.size("words").alias("length")).distinct(), "benchmark")
    wanted = F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes
    start = F.col("place") - F.col("at")
    first = F.greatest(start - SHIFT, F.lit(0))  # the document's words around the item
    found = (_hits(documents.select(F.col(id_column).alias("document"), _words(text_column).alias("words")), seeds, lengths)
             .join(wanted, "hash")
             .select("document", "item", start.alias("start"), (start - first).alias("skip"),
                     F.slice("words", first + 1, start + F.col("length") + SHIFT - first).alias("there"))
             .distinct())

    def agree(shift: int) -> Column:
        return F.transform("words", lambda w, i: F.coalesce(F.get("there", i + F.col("skip") + shift) == w, F.lit(False)))

    laid = found.join(items, "item").select("document", "item", "start", F.size("words").alias("length"), agree(0).alias("straight"),
                                            *[agree(k).alias(f"shifted{k}") for k in range(-SHIFT, SHIFT + 1) if k])
    shifted = [F.col(f"shifted{k}") for k in range(-SHIFT, SHIFT + 1) if k]
    most = F.greatest(*[_joined(*x) for other in shifted for x in ((F.col("straight"), other), (other, F.col("straight")))])
    judged = laid.select("document", "item", "start", "length", (most / F.col("length")).alias("overlap"), _longest(F.col("straight"), min_overlap).alias("matched"))
    enough = F.when(F.col("length") < span, F.col("overlap") == 1).otherwise((F.col("overlap") >= min_overlap) | (F.col("matched") >= min_words))
    best = F.max(F.struct("overlap", "matched", (-F.col("start")).alias("early"), "length"))
    return (judged.where(enough).groupBy("document", "item").agg(best.alias("best"))
            .select(F.col("document").alias(id_column), F.col("item").alias(item_column), "best.overlap", "best.matched", (-F.col("best.early")).alias("place"),
                    F.col("best.length").alias("item_words")))
