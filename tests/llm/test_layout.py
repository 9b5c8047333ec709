"""Sharding, packing, training order and decontamination: round trips and made-up leaks."""

import zlib

import numpy as np
import pytest

from deluge.llm import decontamination, packing, sharding, tokens, training_order


def whole_texts(texts, special_as_text):
    """Every text's ids, tokenised whole, and the end after them."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(tokens.vocabulary())
    tokenizer.encode_special_tokens = special_as_text
    return [np.array([*x.ids, 0], "<u4") for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def encoded(texts):
    found = whole_texts(texts, False)
    assert sum(int((x == 50256).sum()) for x in found) == 2  # the made-up text with two whole special strings
    return found


def test_shards_are_even_and_gapless(documents, texts, nothing):
    rows = sharding.shard(documents.where("doc_id <> 41"), shards=4).orderBy("doc_id").collect()
    assert [r.size for r in rows] == [len((texts[r.doc_id] or "").encode()) + 16 for r in rows]
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    largest, target = max(r.size for r in rows), sum(r.size for r in rows) / 4
    for k in range(4):
        held = [r for r in rows if r.shard == k]
        assert [r.slot for r in held] == list(range(len(held)))
        assert abs(sum(r.size for r in held) - target) <= largest
    assert sharding.shard(nothing).collect() == []


def test_packing_keeps_every_id_once(documents, encoded, nothing):
    pieces = packing.pack(documents).collect()
    at, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == at.get(p.doc_id, 0) and p.doc_tokens == len(encoded[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(encoded[p.doc_id][p.start:p.start + p.length].tobytes())
        at[p.doc_id] = p.start + p.length
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert at == {d: len(x) for d, x in enumerate(encoded)}
    for held in places.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *[n for _, n in sorted(held)]])[:-1].tolist() and sum(n for _, n in held) <= 1024
    assert sum(sum(n for _, n in held) < 1024 for held in places.values()) <= documents.rdd.getNumPartitions()
    assert packing.pack(nothing).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_every_slot_is_taken_once(size):
    slots = training_order.permute(np.arange(size), size, key=5)
    assert sorted(slots.tolist()) == list(range(size))
    assert size < 17 or (slots != training_order.permute(np.arange(size), size, key=6)).any()


def test_shards_hold_the_corpus_and_can_be_resumed(documents, texts, nothing):
    encoded = whole_texts(texts, True)  # this vocabulary file has no special strings
    rows = training_order.write_order(documents, length=64, slots_per_shard=50).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    folder = rows[0].path.rpartition("/")[0]
    read = list(training_order.read_slots(folder, 0, len(rows), 50))
    assert [zlib.crc32(x.tobytes()) for x in read] == [r.ids_crc32 for r in rows]
    resumed = list(training_order.read_slots(folder, 73, 60, 50))
    assert len(resumed) == 60 and all((a == b).all() for a, b in zip(resumed, read[73:]))
    ids = np.bincount(np.concatenate(read), minlength=50257)
    want = np.bincount(np.concatenate(encoded), minlength=50257)
    assert (ids[1:] == want[1:]).all() and {d for r in rows for d in r.documents} == set(range(len(encoded)))
    assert training_order.write_order(nothing).collect() == []


def test_leaks_are_found_though_words_were_replaced(spark, documents, texts, nothing):
    item = [f"word{k}" for k in range(30)]
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    made_up = [(1, "before it " + " ".join(item) + " after"), (2, " ".join(changed).upper()), (3, " ".join(reversed(item))),
               (4, " ".join(item[:8])), (5, None), (6, ""), (7, "x " * 50 + "\n".join(item))]
    leaks = decontamination.contaminated(spark.createDataFrame(made_up, "doc_id long, text string"),
                                         spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short")], "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.place) for r in leaks.collect()} == {(1, 10, 2), (2, 10, 0), (7, 10, 50)}
    benchmark = spark.createDataFrame([(0, texts[2])], "item_id int, text string")
    same = {d for d, t in enumerate(texts) if t in (texts[2], texts[2].replace("the", "a", 1))}
    assert {r.doc_id for r in decontamination.contaminated(documents, benchmark).collect()} == same
    assert decontamination.contaminated(nothing, benchmark).collect() == []


def test_parts_of_items_and_items_with_added_words_are_found(spark):
    long, short = [f"long{k}" for k in range(53)], [f"short{k}" for k in range(15)]
    made_up = [(1, "so " + " ".join(long[10:30]) + " and on"), (2, " ".join(short[:7] + ["added"] + short[7:])), (3, " ".join(short[:7] + short[8:])),
               (4, " ".join(long[:8]) + " something else entirely follows here"), (5, " ".join(long[:20] + ["added"] * 9 + long[20:]))]
    leaks = decontamination.contaminated(spark.createDataFrame(made_up, "doc_id long, text string"),
                                         spark.createDataFrame([(10, " ".join(long)), (11, " ".join(short))], "item_id int, text string"))
    found = {(r.doc_id, r.item_id): (round(r.overlap * (53 if r.item_id == 10 else 15)), r.matched) for r in leaks.collect()}
    assert set(found) == {(1, 10), (2, 11), (3, 11), (5, 10)}
    assert (found[1, 10], found[2, 11][0], found[3, 11][0], found[5, 10]) == ((20, 20), 15, 14, (33, 33))


def test_short_items_are_found_whole_only(spark):
    made_up = [(1, "they asked: Who wrote the old song"), (2, "who wrote the new song"), (3, "yes"), (4, "who wrote the old"), (5, "well yes it was " + "so " * 20)]
    leaks = decontamination.contaminated(spark.createDataFrame(made_up, "doc_id long, text string"),
                                         spark.createDataFrame([(10, "who wrote the old song"), (11, "Yes"), (12, "")], "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.place, r.item_words) for r in leaks.collect()} == {(1, 10, 2, 5), (3, 11, 0, 1), (5, 11, 1, 1)}
