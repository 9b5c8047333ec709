"""Groups of spelling variants: words of a corpus that differ by a single letter.

The words form a trie, kept as a table with one row for each node (a
beginning shared by some words) that lists what follows it.  A
frontier of states (word, position, node, edits) is joined with that table
level by level.  A state without an edit walks along its own word; at each
node it may leave it by replacing or dropping the letter at its position, and
from there the rest has to match.  A state that has spent its edit and ends at
a word has found a neighbour.

Near the root almost every letter branches, so words are entered twice,
forwards and backwards: of two words that differ in one place, one reading
agrees for at least half of the word, and edits are only tried from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import passing_folder, written

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONG = 48  # words from this length on are compared by what is left without one letter
MOST_STEPS = 18  # counts grow tenfold from form to form, and a long has 19 digits


def count_words(documents: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of all runs of letters of at least ``min_length`` that occur ``min_count`` times, A to Z in lower case."""
    run = F.explode(F.regexp_extract_all(text_column, F.lit(f"({LETTERS}{{{min_length},}})")))
    counts = documents.select(run.alias("run")).groupBy("run").count()
    return (counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= min_count))


def _pairs_of_long_words(words: DataFrame) -> DataFrame:
    """Near pairs of words of ``LONG`` letters or more: they agree once a letter is left out of one or of both.

    What is left without one letter is shared by no more words than the alphabet allows.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length("word")),
                      lambda i: F.xxhash64(F.concat(F.substr("word", F.lit(1), i - 1), F.substr("word", i + 1))))
    rests = words.where(F.length("word") >= LONG).select(
        "word", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("word")), cut))).alias("rest"))
    return (rests.alias("a").join(rests.select("rest", F.col("word").alias("near")).alias("b"), "rest")
            .where("word < near").select("word", "near").distinct().where(F.levenshtein("word", "near", 1) == 1))


def _step(states: DataFrame) -> DataFrame:
    """What follows from states at their nodes: rows of (found, position, passed, edits).

    ``passed`` is the beginning matched so far, that is the next node's text.
    ``ahead`` holds the next two letters of all words below the node (fewer at
    a word's end), so a state moves on only if it can also move once more.
    """
    word, at, passed = F.col("reading"), F.col("position"), F.col("passed")
    letters = lambda start, count: F.substr(word, at + start, F.lit(count))
    here, letter, second, after = letters(1, 2), letters(1, 1), letters(2, 1), letters(2, 2)

    def state(position, text, edits, found=None):
        return F.struct((F.lit(False) if found is None else found).alias("found"), position.cast("int").alias("position"),
                        text.alias("passed"), F.lit(edits).alias("edits"))

    one = lambda condition, move: F.when(condition, F.array(move)).otherwise(F.array())
    matching = one(F.array_contains("ahead", here), state(at + 1, F.concat(passed, letter), 1, here == ""))
    walking = one(here != "", state(at + 1, F.concat(passed, letter), 0))
    replacing = F.transform(F.filter("ahead", lambda x: (x != "") & (F.substr(x, F.lit(1), F.lit(1)) < letter) & (F.substr(x, F.lit(2)) == second)),
                            lambda x: state(at + 1, F.concat(passed, F.substr(x, F.lit(1), F.lit(1))), 1))
    dropping = one((second != letter) & F.array_contains("ahead", after), state(at + 2, F.concat(passed, second), 1, after == ""))
    moves = F.when(F.col("edits") == 1, matching).when(here == "", F.array()).otherwise(F.concat(walking, replacing, dropping))
    return states.select("reading", "backwards", F.inline(moves))


def _pairs_in_trie(words: DataFrame, folder: str) -> DataFrame:
    """Near pairs of words of at most ``LONG`` letters, by a frontier that moves down the trie."""
    readings = words.where(F.length("word") <= LONG).select(
        F.inline(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("reading")),
                         F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("reading")))))
    size = F.length("reading")
    least, longest = readings.agg(F.min(size), F.max(size)).first()
    if least is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    start = least // 2
    # every word becomes many rows here, so the words are spread over all tasks first, however few files hold them
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (readings.repartition(tasks, "reading").select("backwards", "reading", F.explode(F.sequence(F.lit(start), size)).alias("depth"))
             .select("backwards", "depth", F.substr("reading", F.lit(1), F.col("depth")).alias("passed"),
                     F.substr("reading", F.col("depth") + 1, F.lit(2)).alias("next"))
             .groupBy("depth", "backwards", "passed").agg(F.collect_set("next").alias("ahead")))
    nodes = written(nodes, "trie", folder)
    frontier, found = None, []
    for depth in range(start, longest + 1):  # a word enters where its second half begins
        entering = readings.where(F.floor(size / 2) == depth).select(
            "reading", "backwards", F.lit(depth).alias("position"), F.substr("reading", F.lit(1), F.lit(depth)).alias("passed"),
            F.lit(0).alias("edits"))
        states = entering if frontier is None else frontier.unionByName(entering)
        level = nodes.where(F.col("depth") == depth).drop("depth")
        moved = written(_step(states.join(level, ["backwards", "passed"])), "frontier", folder)
        found.append(moved.where("found"))
        frontier = moved.where("not found").drop("found")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    forwards = lambda c: F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c))
    return pairs.select(forwards("reading").alias("word"), forwards("passed").alias("near")).distinct()


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) in both orders for all words that differ by one inserted, deleted or replaced letter."""
    with passing_folder(words.sparkSession, "spelling") as folder:
        pairs = _pairs_in_trie(words, folder).unionByName(_pairs_of_long_words(words)).distinct()
        both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()
        return written(both, "neighbours")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word's usual form: its most frequent neighbour, if that is ``ratio`` times as frequent.

    ``words`` holds distinct words and their counts ``n``, as ``count_words``
    returns them.  Returns word, n, ``n_near`` (neighbours), ``form`` and
    ``form_n`` (null without one; of equally frequent forms the first by code
    points) and ``root``, the end of the chain of forms, which is the word
    itself if it has none.  No words give an empty result.
    """
    words = written(words.select("word", "n"), "words")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    strong = -F.col("best.n") >= ratio * F.col("n")
    named = written(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.n")).alias("form_n")), "forms")
    steps = named.where("form is not null").select("word", F.col("form").alias("root"))
    reach = 1
    while reach < MOST_STEPS:  # each time every word jumps as far again
        steps = written(steps, "roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
    return named.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
