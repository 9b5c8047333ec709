"""Tokenise whole text columns with a byte-level BPE vocabulary, each distinct piece of text once.

Byte-level BPE first splits a text into pieces and never merges across
them.  Texts are cut here at borders that are certain to lie between two
such pieces; each distinct cutting is tokenised once per worker and its ids
are laid out for every place it occurs.  The ids equal those of tokenising
the texts whole.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable

import numpy as np

from deluge.llm.textscan import Texts

CACHE = 1_000_000  # distinct pieces a worker keeps
#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_POINT = np.zeros(256, bool)
_POINT[33:127] = True
_POINT[48:58] = _POINT[65:91] = _POINT[97:123] = False


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> bytes:
    """A tokenizer file's bytes, read where the job is started so that executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _special_strings(file: bytes) -> re.Pattern | None:
    """Finds the strings that a tokenizer file gives an id of their own wherever a text holds them."""
    found = [x["content"].encode() for x in json.loads(file).get("added_tokens", [])] if file[:1] == b"{" else []
    return re.compile(b"|".join(re.escape(x) for x in sorted(found, key=len, reverse=True))) if found else None


def _borders(t: Texts, special: re.Pattern | None = None) -> np.ndarray:
    """Starts of the pieces: white space after a word, and ASCII punctuation after an ASCII letter.

    White space outside ASCII joins the ASCII white space after it, so there
    is no border behind a character that could be such (E2 80 .. and the
    like; some other characters are left uncut with them).  A special string
    is never cut.
    """
    d = t.data
    begin = np.zeros(len(d), bool)
    begin[1:] = (_SPACE[d[1:]] & ~_SPACE[d[:-1]]) | (_POINT[d[1:]] & _LETTER[d[:-1]])
    wide = (d[1:-1] >= 0x80) & (np.isin(d[:-2], (0x80, 0x81, 0x9A)) | (d[:-2] == 0xC2))
    begin[2:] &= ~wide
    for x in special.finditer(t.data) if special else ():
        begin[x.start() + 1:x.end()] = False
    edge = t.offsets[:-1]
    begin[edge[edge < len(d)]] = True
    return np.flatnonzero(begin)


def _json_tokenizer(file: bytes) -> Callable[[list[str]], list[list[int]]]:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_buffer(file)
    return lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def _rank_tokenizer(file: bytes) -> Callable[[list[str]], list[list[int]]]:
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda pieces: [encoding.encode_ordinary(x) for x in pieces]


class Tokens:
    """Turns texts into ids and remembers the pieces it has met."""

    def __init__(self, file: bytes, keep: int = CACHE):
        self._ids_of = _json_tokenizer(file) if file[:1] == b"{" else _rank_tokenizer(file)
        self._special = _special_strings(file)
        self._keep = keep
        self._forget()

    def _forget(self) -> None:
        self._hash, self._start, self._count, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self._hash) + len(hashes) > self._keep:
            self._forget()
        found = self._ids_of(pieces)
        count = np.fromiter(map(len, found), np.int64, len(found))
        start = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.fromiter((i for x in found for i in x), np.uint32, int(count.sum()))])
        order = np.argsort(np.concatenate([self._hash, hashes]), kind="stable")
        self._hash, self._start, self._count = (np.concatenate(x)[order] for x in ((self._hash, hashes), (self._start, start), (self._count, count)))

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._hash, hashes), max(len(self._hash) - 1, 0))
        return self._hash[at] == hashes if len(self._hash) else np.zeros(len(hashes), bool)

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the index of each text's first id (one more at the end)."""
        start = _borders(t, self._special)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(t.offsets), np.int64)
        end = np.append(start[1:], len(t.data))
        hashes, place, inverse = np.unique(t.hasher()(start, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(~self._known(hashes))
        if len(self._hash) + len(new) > self._keep:
            self._forget()
            new = np.arange(len(hashes))
        if len(new):
            raw = t.data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[place[new]].tolist(), end[place[new]].tolist())])
        at = np.searchsorted(self._hash, hashes)
        first, many = self._start[at][inverse], self._count[at][inverse]
        through = np.cumsum(many)
        ids = self._ids[np.repeat(first - through + many, many) + np.arange(int(through[-1]))]
        return ids, np.concatenate([[0], through])[np.searchsorted(start, t.offsets)]
