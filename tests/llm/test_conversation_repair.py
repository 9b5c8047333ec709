"""Conversation repair against a search through all edits.  All turns here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from deluge.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(codes):
    """The cheapest edits, first by letters: every way is tried in order of cost."""
    ways = [(0, "", 0, "")]
    while ways:
        cost, letters, at, roles = heapq.heappop(ways)
        if at == len(codes) and SOUND.fullmatch(roles):
            return letters, cost
        if len(letters) > len(codes) + 3:
            continue
        for role in "ua":
            heapq.heappush(ways, (cost + 5, letters + "I", at, roles + role))
        if at < len(codes):
            heapq.heappush(ways, (cost + 2, letters + "D", at + 1, roles))
            if codes[at] != "-":
                stays = cost + 5 * codes[at].isupper()
                heapq.heappush(ways, (stays, letters + "K", at + 1, roles + codes[at].lower()))
                for role in "ua":
                    heapq.heappush(ways, (stays + 1, letters + "R", at + 1, roles + role))


def test_repairs_equal_a_search_through_all_edits():
    r = random.Random(1)
    for _ in range(300):
        codes = "".join(r.choice("suauauxSUAX-") for _ in range(r.randint(0, 5)))
        assert repair.repair_codes(codes) == cheapest(codes)[0], codes


@pytest.mark.parametrize("modulus", [2, 7, (1 << 61) - 1])
def test_order_of_sequences_survives_equal_hashes(modulus):
    r = random.Random(modulus)
    known = repair.Sequences(modulus)
    words = {"".join(r.choice("DIK") for _ in range(r.randint(1, 40))) for _ in range(150)} | {"K" * 30, "K" * 30 + "D", "K" * 31}
    nodes = {w: known.extended(0, w) for w in words}
    for a in words:
        assert known.text(nodes[a]) == a
        for b in words:
            assert known.less(nodes[a], nodes[b]) == (a < b), (a, b)


SCHEMA = "conv_id long, turn long, role string, text string, place string, conversation int"


def report(spark, rows, **options):
    table = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: r for r in repair.report(table, **options).collect()}


def test_faults_and_repaired_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "), (1, 2, "assistant", "Hello. "), (1, 5, "user", "so"),
            (2, None, "user", None), (2, None, None, " \n"), (3, 4, None, "Who am I?"), (3, 5, "assistant", "You."), (None, 1, "user", "Lost."),
            (4, 1, "user", "One?"), (4, 2, "user", "Two?"), (4, 3, "user", "Three?")]
    found = report(spark, rows)
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {k: tuple(r)[1:] for k, r in found.items()} == {
        1: (2, 0, 1, 1, 1, "KKKDD", 4, digest("system:Be kind.", "user:Hi!", "assistant:Hello. ")),
        2: (0, 2, 0, 0, 1, "DD", 4, digest()),
        3: (0, 0, 0, 0, 1, "RK", 1, digest("user:Who am I?", "assistant:You.")),
        4: (0, 0, 0, 0, 2, "DKR", 3, digest("user:Two?", "assistant:Three?"))}


def test_long_conversations_in_blocks(spark):
    r = random.Random(5)
    rows = [(k % 3, k, r.choice(["user", "assistant", "system", "tool"]), r.choice(["", f"{k}.", f"{k}.", f"{k}", "Yes."])) for k in range(900)]
    rows += [(9, 1, "user", "Again.")] * 400
    whole, blocks = report(spark, rows), report(spark, rows, block=7)
    assert whole == blocks and len(whole) == 4
    assert len(whole[9].audit) in (400, 401) and whole[9].duplicate == 399


def test_no_turns(spark):
    assert report(spark, []) == {}
