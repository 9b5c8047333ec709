"""Repair of damaged conversations at the least cost, with an audit of every edit.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn.  Each row of a damaged one is kept (K), given another
role (R, cost 1) or deleted (D, cost 2); turns without text can be inserted (I,
cost 5).  Blank and repeated rows have to go, and a row that breaks off costs 5
more if it stays.  Among the cheapest repairs the one whose letters come first
in the alphabet is chosen.

A dynamic program runs over the rows and holds one best sequence of edits for
each state of the conversation.  Sequences share their beginnings as linked
nodes; two equally dear ones are compared by a search for their longest common
beginning, over ancestors at distances of powers of two and rolling hashes.

Long conversations are cut into blocks.  Each block is solved for every state
it can start in, and a pass over the blocks' costs joins them up, so that no
task has to hold a whole conversation's rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deluge.llm.corpus import written

BLOCK = 2000
DELETE, REROLE, INSERT, BROKEN_OFF = 2, 1, 5, 5
SPACE = " \t\n\x0b\f\r"

# States by the last role so far: none, system, user, assistant; and the roles that may follow.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEW_ROLE = {NONE: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # of a turn added or changed in this state
CLOSING = {NONE: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}  # inserted turns that complete a conversation


def _moves(code: str) -> list[list[tuple[str, int, int]]]:
    """For each state the (letters, cost, next state) by which a row may be passed.

    ``code`` is the row's role by its initial (x: none of the three), a capital if the text breaks off, - if the row has to go.
    """
    moves = []
    for state in range(4):
        found = [("D", DELETE, state)]
        for inserted in ("", "I") if code != "-" else ():
            at = AFTER[state, NEW_ROLE[state][0]] if inserted else state
            cost = INSERT * len(inserted) + BROKEN_OFF * code.isupper()
            if (at, code.lower()) in AFTER:
                found.append((inserted + "K", cost, AFTER[at, code.lower()]))
            found.append((inserted + "R", cost + REROLE, AFTER[at, NEW_ROLE[at][0]]))
        moves.append(found)
    return moves


MOVES = {code: _moves(code) for code in "suaxSUAX-"}


class Sequences:
    """Strings that share their beginnings: each is a node that points to the string without its last letter."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus, self.letter, self.hash, self.up, self.depth, self.longer = modulus, [""], [0], [[]], [0], {}

    def extended(self, node: int, letters: str) -> int:
        for letter in letters:
            known = self.longer.get((node, letter))
            if known is None:
                known = self.longer[node, letter] = len(self.letter)
                ancestors = [node]
                while len(self.up[ancestors[-1]]) >= len(ancestors):
                    ancestors.append(self.up[ancestors[-1]][len(ancestors) - 1])
                self.letter.append(letter)
                self.hash.append((self.hash[node] * 257 + ord(letter)) % self.modulus)
                self.up.append(ancestors)
                self.depth.append(self.depth[node] + 1)
            node = known
        return node

    def _cut(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before string ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        differ = None
        if self.hash[x] != self.hash[y]:
            for k in reversed(range(len(self.up[x]))):
                if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                    x, y = self.up[x][k], self.up[y][k]
            differ, x, y = (x, y), self.up[x][0], self.up[y][0]
        while x != y:  # one hash for two strings: go by their letters
            if self.letter[x] != self.letter[y]:
                differ = x, y
            x, y = self.up[x][0], self.up[y][0]
        return self.letter[differ[0]] < self.letter[differ[1]] if differ else self.depth[a] < self.depth[b]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


def solve(codes: str, start: int, sequences: Sequences) -> dict[int, tuple[int, int]]:
    """The cheapest edits of a run of rows: for each state it can end in, their cost and their node in ``sequences``."""
    best = {start: (0, 0)}
    for code in codes:
        moved: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            for letters, price, after in MOVES[code][state]:
                rival = moved.get(after)
                if rival is None or cost + price <= rival[0]:
                    end = sequences.extended(node, letters)
                    if rival is None or cost + price < rival[0] or sequences.less(end, rival[1]):
                        moved[after] = cost + price, end
        best = moved
    return best


@lru_cache(100_000)
def repair_codes(codes: str) -> str:
    """The letters of the best repair of a whole conversation."""
    sequences = Sequences()
    best = None
    for state, (cost, node) in solve(codes, NONE, sequences).items():
        rival = cost + INSERT * len(CLOSING[state]), sequences.extended(node, CLOSING[state])
        if best is None or rival[0] < best[0] or rival[0] == best[0] and sequences.less(rival[1], best[1]):
            best = rival
    return sequences.text(best[1])


def _whole(codes: pd.Series) -> pd.Series:
    return codes.map(repair_codes)


WAYS = "array<struct<start:int,end:int,cost:long,nth:int,edits:string>>"


def _paths(codes: pd.Series) -> pd.Series:
    """All ways through a block; ``nth`` orders those from one start by their letters."""
    def ways(text: str) -> list[dict]:
        found = []
        for start in range(4):
            sequences = Sequences()
            ends = [(sequences.text(node), end, cost) for end, (cost, node) in solve(text, start, sequences).items()]
            found += [{"start": start, "end": end, "cost": cost, "nth": nth, "edits": edits}
                      for nth, (edits, end, cost) in enumerate(sorted(ends))]
        return found
    return codes.map(ways)


CHOSEN = "array<struct<block:long,start:int,end:int,closing:string>>"


def _joined(blocks: pd.Series) -> pd.Series:
    """The way through each block on the best repair of a conversation, from the costs of all ways."""
    def best(parts) -> list[dict]:
        reached = {NONE: (0, 0)}  # state: cost, and the place of its letters among those of the other states
        came = []
        for part in parts:
            options = {}
            for way in part["ways"]:
                if way["start"] in reached:
                    cost, nth = reached[way["start"]]
                    option = cost + way["cost"], nth, way["nth"], way["start"]
                    options[way["end"]] = min(options.get(way["end"], option), option)
            order = sorted(options, key=lambda state: options[state][1:3])
            came.append((part["block"], {state: option[3] for state, option in options.items()}))
            reached = {state: (options[state][0], nth) for nth, state in enumerate(order)}
        state = min(reached, key=lambda s: (reached[s][0] + INSERT * len(CLOSING[s]), reached[s][1]))
        chosen, closing = [], CLOSING[state]
        for block, starts in reversed(came):
            chosen.append({"block": block, "start": starts[state], "end": state, "closing": closing})
            state, closing = starts[state], ""
        return chosen
    return blocks.map(best)


STEPS = "array<struct<at:int,edit:string,new_role:string,price:int>>"


def _described(codes: pd.Series, edits: pd.Series, start: pd.Series) -> pd.Series:
    """Each letter with the row it concerns, the role it gives and its cost."""
    def steps(text: str, letters: str, state: int) -> list[dict]:
        found, at = [], 0
        for letter in letters:
            code = "" if letter == "I" else text[at]
            role = NEW_ROLE[state] if letter in "IR" else None
            price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter] + BROKEN_OFF * (letter in "KR" and code.isupper())
            found.append({"at": at, "edit": letter, "new_role": role, "price": price})
            if letter != "D":
                state = AFTER[state, role[0] if role else code.lower()]
            at += letter != "I"
        return found
    return pd.Series([steps(*row) for row in zip(codes, edits, start)])


def _placed(rows: DataFrame) -> DataFrame:
    """Every row's place in its conversation and its first fault.

    Places are counted over ranges of all rows, so a long conversation lies in many tasks.
    """
    order = ["turn", "role", "digest", "row"]
    ranged = written(rows.drop("text").repartitionByRange("conversation", *order).withColumn("part", F.spark_partition_id()), "turns")
    parts = Window.partitionBy("conversation")
    before = ranged.groupBy("conversation", "part").count().select(
        "conversation", "part", F.sum("count").over(parts).alias("size"),
        F.coalesce(F.sum("count").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("conversation", "part").orderBy(*order))
    placed = written(ranged.withColumn("nth", nth).join(before, ["conversation", "part"])
                     .withColumn("place", F.col("before") + F.col("nth") - 1).drop("part", "before", "nth"), "turns")
    first = placed.groupBy("conversation", "digest").agg(F.min("place").alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("broken_off"), "truncated"))
    return written(placed.join(first, ["conversation", "digest"]).select("conversation", "size", "place", "turn", "role", "row",
                                                                        fault.alias("fault")), "turns")


def _edits(placed: DataFrame, block: int) -> DataFrame:
    """The best repair's edits: conversation, block, nth, place, edit, new_role, price."""
    initial = F.substr("role", F.lit(1), F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    ordered = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = written(placed.groupBy("conversation", "size", F.floor(F.col("place") / block).alias("block")).agg(
        F.array_join(F.transform(ordered, lambda r: r["code"]), "").alias("codes")), "blocks")
    short = blocks.where(F.col("size") <= block).select(
        "conversation", "block", "codes", F.pandas_udf(_whole, "string")("codes").alias("edits"), F.lit(NONE).alias("start"))
    ways = written(blocks.where(F.col("size") > block).select(
        "conversation", "block", "codes", F.pandas_udf(_paths, WAYS)("codes").alias("ways")), "ways")
    costs = ways.select("conversation", F.struct("block", F.transform("ways", lambda w: w.dropFields("edits")).alias("ways")).alias("part"))
    chosen = (costs.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"))
              .select("conversation", F.inline(F.pandas_udf(_joined, CHOSEN)("parts"))))
    taken = F.filter("ways", lambda w: (w["start"] == F.col("start")) & (w["end"] == F.col("end")))[0]
    long = ways.join(chosen, ["conversation", "block"]).select(
        "conversation", "block", "codes", F.concat(taken["edits"], "closing").alias("edits"), "start")
    described = F.pandas_udf(_described, STEPS)("codes", "edits", "start")
    steps = short.unionByName(long).select("conversation", "block", F.posexplode(described).alias("nth", "step"))
    return steps.select("conversation", "block", "nth", (F.col("block") * block + F.col("step.at")).alias("place"), "step.edit",
                        "step.new_role", "step.price")


def repair(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text", block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The rows' faults, and the edits that repair every conversation.

    The first table has a row per input row: conversation, ``place`` (from 0,
    by turn, nulls first), turn, role, ``fault`` (blank, duplicate: role and text
    came before, truncated: no full stop, question or exclamation mark at the
    end, or null) and ``illegal``: its role may not follow the one before.  The
    second has a row per edit: conversation, ``block`` and ``nth`` (their order),
    edit, role, text and price; deleted rows have no role and text.  Rows of one
    turn are ordered by role and checksum.  Null texts are blank, rows without a
    role can't stay as they are, and rows without a conversation are left out.
    """
    conversation, turn, role, text = (F.col(c) for c in (conversation_column, turn_column, role_column, text_column))
    solid = F.rtrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    said = F.concat(F.coalesce(F.octet_length(role), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    rows = written(turns.where(conversation.isNotNull()).select(
        conversation.alias("conversation"), turn.alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(said, 256)).alias("digest"), (solid == "").alias("blank"),
        (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("broken_off"), F.monotonically_increasing_id().alias("row")), "turns")
    placed = _placed(rows)
    initial = F.coalesce(F.substr("role", F.lit(1), F.lit(1)), F.lit(""))
    previous = placed.select("conversation", (F.col("place") + 1).alias("place"), initial.alias("previous"))
    faults = (placed.join(previous, ["conversation", "place"], "left")
              .withColumn("illegal", (F.col("place") > 0) & ~F.concat("previous", initial).isin("su", "ua", "au"))
              .select("conversation", "place", "turn", "role", "fault", F.coalesce("illegal", F.lit(False)).alias("illegal")))
    edits = written(_edits(placed, block), "edits")
    stays = F.col("edit").isin("K", "R")
    kept = (edits.where(stays).join(placed.select("conversation", "place", "row"), ["conversation", "place"])
            .join(rows.select("row", "role", "text"), "row").withColumn("role", F.coalesce("new_role", "role")))
    others = edits.where(~stays).withColumns({"role": F.col("new_role"), "text": F.when(F.col("edit") == "I", "")})
    order = ["conversation", "block", "nth", "edit", "role", "text", "price"]
    return faults, kept.select(order).unionByName(others.select(order))


AUDITS = ["audit", "cost", "repaired_sha256"]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit, cost and SHA-256 of each conversation's repaired rows, from sorted edits; texts are hashed as they pass."""
    current = letters = None
    for batch in chain(batches, [None]):
        done = []
        rows = zip(*(column.to_pylist() for column in batch.columns)) if batch else [(None, None, None, None)]
        for conversation, edit, line, price in rows:
            if conversation != current:
                if letters:
                    done.append((current, "".join(letters), cost, digest.hexdigest()))
                current, letters, cost, digest, between = conversation, [], 0, hashlib.sha256(), b""
            if edit:
                letters.append(edit)
                cost += price
            if line is not None:
                digest.update(between + line.encode())
                between = b"\n"
        kind = batch.schema.field(0).type if batch else kind if done else None
        if done:
            columns = [pa.array(v, t) for v, t in zip(zip(*done), [kind, pa.string(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays(columns, ["conversation", *AUDITS])


def report(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """A row per conversation: what was wrong with it, the edits' letters, their cost and the repaired text's SHA-256.

    ``gaps`` counts the turn numbers missing between the first and the last;
    blank, duplicate, truncated and illegal count rows (see ``repair``).  The
    repaired text has a line ``role:text`` for each turn.
    """
    faults, edits = repair(turns, conversation_column, turn_column, role_column, text_column, block)
    counts = faults.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    lines = (edits.repartition("conversation").sortWithinPartitions("conversation", "block", "nth")
             .select("conversation", "edit", F.concat("role", F.lit(":"), "text").alias("line"), "price"))
    kind = faults.schema["conversation"].dataType.simpleString()
    audits = lines.mapInArrow(_audits, f"conversation {kind}, audit string, cost long, repaired_sha256 string")
    return counts.join(audits, "conversation").withColumnRenamed("conversation", conversation_column)
