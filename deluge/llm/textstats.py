"""Document statistics counted over whole texts, vectorised per Arrow batch."""

from __future__ import annotations

import numpy as np

from deluge.llm.textscan import Texts, mix, per_text, sums

WINDOW = 8  # words in a window whose repeats count
_ROW = np.uint64(0xA24BAED4963EE407)
_STEP = np.uint64(0x9FB21C651E98DF25)


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _bytes(b"#*$%&|<>")
_UPPER = _bytes(bytes(range(65, 91)))
_DIGIT = _bytes(b"0123456789")
_POINT = _bytes(b".,;:!?'\"()-")
_SHOUT = _bytes(b"!")
_PIPE = _bytes(b"|")
_VOWEL = _bytes(b"aeiouAEIOU")
_TAIL = np.zeros(256, bool)
_TAIL[0x80:0xC0] = True  # bytes that continue a code point


def count(table: np.ndarray, t: Texts) -> np.ndarray:
    """Per text, how many of its bytes are marked in ``table``."""
    return per_text(np.flatnonzero(table[t.data]), t.offsets)


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of words found twice or more in that text.

    ``hashes`` holds a hash per word, ``first`` the index of each text's
    first word.  A window's key also carries its text, so equal windows of
    different texts never meet.
    """
    n = len(hashes)
    texts = len(first) - 1
    if n < window:
        return np.zeros(texts, np.int64)
    key = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        key = key * _STEP + hashes[k:n - window + 1 + k]
    text = np.repeat(np.arange(texts), np.diff(first))
    inside = text[:n - window + 1] == text[window - 1:]
    at = np.flatnonzero(inside)
    key = mix(key[at] + text[at].astype(np.uint64) * _ROW)
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(texts, np.int64)
    found = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    hit = at[twice[found] == key]
    edge = np.bincount(hit, minlength=n + 1) - np.bincount(hit + window, minlength=n + 1)
    return sums((np.cumsum(edge)[:n] > 0).astype(np.int64), first)


def repeated_lines(t: Texts, hasher, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and those of them equal to an earlier line of the text."""
    begin, end, first = t.lines()
    full = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    text = np.repeat(np.arange(len(t.offsets) - 1), np.diff(first))[full]
    key = mix(hasher(begin[full], end[full]) + text.astype(np.uint64) * _ROW)
    _, kept = np.unique(key, return_index=True)
    lines = np.bincount(text, minlength=len(t.offsets) - 1)
    return lines, lines - np.bincount(text[kept], minlength=len(t.offsets) - 1)


def rule_counts(t: Texts) -> dict[str, np.ndarray]:
    """The counts that plain quality rules read: words, their code points, symbols, repeated lines and words."""
    start, end, first = t.words()
    hasher = t.hasher()
    space = _bytes(b"\t\n\v\f\r ")
    size = np.diff(t.offsets)
    return {"n_words": np.diff(first), "word_chars": size - count(_TAIL, t) - count(space, t),
            "n_symbols": count(_SYMBOL, t), "n_dup_lines": repeated_lines(t, hasher, start)[1],
            "n_repeat_words": repeated_words(hasher(start, end), first)}


STATISTICS = ["log_words", "word_length", "longest_word", "distinct_words", "repeated_words", "symbols", "upper",
              "digits", "points", "shouts", "pipes", "vowels", "non_ascii", "log_lines", "repeated_lines",
              "words_per_line", "symbol_words"]


def statistics(t: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` per text: lengths, shares of kinds of characters, and repetition.

    Every value is finite; an empty text has zeros throughout.
    """
    start, end, first = t.words()
    hasher = t.hasher()
    hashes = hasher(start, end)
    texts = len(t.offsets) - 1
    words = np.diff(first)
    size = np.diff(t.offsets).astype(float)
    some, full = np.maximum(words, 1), np.maximum(size, 1)
    text = np.repeat(np.arange(texts), words)
    length = end - start
    longest = np.zeros(texts)
    np.maximum.at(longest, text, length)
    _, once = np.unique(mix(hashes + text.astype(np.uint64) * _ROW), return_index=True)
    distinct = np.bincount(text[once], minlength=texts)
    lines, same = repeated_lines(t, hasher, start)
    share = {name: count(table, t) / full for name, table in
             (("symbols", _SYMBOL), ("upper", _UPPER), ("digits", _DIGIT), ("points", _POINT), ("shouts", _SHOUT),
              ("pipes", _PIPE), ("vowels", _VOWEL))}
    marked = sums(_SYMBOL[t.data[end - 1]].astype(np.int64), first) if len(end) else np.zeros(texts)
    columns = {"log_words": np.log1p(words), "word_length": sums(length, first) / some, "longest_word": np.log1p(longest),
               "distinct_words": distinct / some, "repeated_words": repeated_words(hashes, first) / some, **share,
               "non_ascii": count(np.arange(256) > 127, t) / full, "log_lines": np.log1p(lines),
               "repeated_lines": same / np.maximum(lines, 1), "words_per_line": np.log1p(words / np.maximum(lines, 1)),
               "symbol_words": marked / some}
    return np.stack([np.asarray(columns[name], float) for name in STATISTICS], axis=1)
