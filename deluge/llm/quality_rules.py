"""Quality rules: a calibrated n-gram classifier and plain counts, held against fixed thresholds.

A logistic regression over hashed word and character n-grams is fitted on a
bounded sample of labelled documents, its scores are turned into
probabilities on labelled documents kept apart (Platt scaling), and every
whole text is then scored in Arrow batches.  A document fails when it is
very short, when much of it repeats itself, or when its probability of
being good lies below the threshold.

Nulls and empty texts have no words and fail; labels that are null are not
learnt from; repeated rows are scored one by one; an empty table gives an
empty result.  Without labels of both kinds the rules on counts decide alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deluge.llm.corpus import bounded_sample
from deluge.llm.textscan import Texts, byte_texts, chunks, sums
from deluge.llm.textstats import rule_counts

BITS = 18
SAMPLE_ROWS = 3000  # labelled documents to learn from, at most
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

_SPREAD = np.uint32(2654435761)
_SHIFT = np.uint32(32 - BITS)
_SIZE = 1 << BITS


@dataclass
class TextModel:
    """Weights of word and character n-gram slots, a bias, and the scale and shift of the calibration."""

    words: np.ndarray
    chars: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def raw(self, t: Texts) -> np.ndarray:
        """Log-odds before calibration: the mean weight of a text's words plus that of its character 3-grams."""
        words, first = _word_slots(t)
        grams = _char_slots(t)
        last = np.minimum(np.maximum(t.offsets[1:] - 2, t.offsets[:-1]), len(grams))
        total = np.concatenate([[0.0], np.cumsum(self.chars[grams], dtype=np.float64)])
        start = np.minimum(t.offsets[:-1], len(grams))
        return (self.bias + sums(self.words[words].astype(np.float64), first) / np.maximum(np.diff(first), 1)
                + (total[last] - total[start]) / np.maximum(last - start, 1))

    def probability(self, t: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(t) + self.shift, -50, 50)))


def _word_slots(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = t.words()
    return (t.hasher()(start, end) >> np.uint64(64 - BITS)).astype(np.int64), first


def _char_slots(t: Texts) -> np.ndarray:
    """A slot for the three bytes at each position; the last two positions of a text reach into the next one."""
    b = t.data.astype(np.uint32)
    return ((b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * _SPREAD) >> _SHIFT if len(b) > 2 else b[:0]


def _sparse(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the feature matrix: each slot's share among a text's words or 3-grams."""
    rows, columns, values = [], [], []
    for piece in chunks(pa.array(texts, pa.binary())):
        words, first = _word_slots(piece)
        grams = _char_slots(piece).astype(np.int64) + _SIZE
        for i in range(piece.hi - piece.lo):
            for slots in (words[first[i]:first[i + 1]], grams[piece.offsets[i]:max(piece.offsets[i + 1] - 2, piece.offsets[i])]):
                slot, n = np.unique(slots, return_counts=True)
                rows.append(np.full(len(slot), piece.lo + i))
                columns.append(slot)
                values.append(n / max(len(slots), 1))
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


def _descend(features: tuple, y: np.ndarray, steps: int = 120, rate: float = 0.5, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression, the last one the bias, by full-batch steps scaled per weight (Adam)."""
    row, column, value = features
    w, m, v = np.zeros(2 * _SIZE + 1), np.zeros(2 * _SIZE + 1), np.zeros(2 * _SIZE + 1)
    for k in range(1, steps + 1):
        z = np.bincount(row, weights=value * w[column], minlength=len(y)) + w[-1]
        off = 1 / (1 + np.exp(-np.clip(z, -50, 50))) - y
        g = np.append(np.bincount(column, weights=value * off[row], minlength=2 * _SIZE), off.sum()) / len(y) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return w


def _platt(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn scores into probabilities (Newton steps on smoothed labels)."""
    good, bad = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([z, np.ones(len(z))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(slope, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0])), -2, 2)
    return max(float(at[0]), 1e-3), float(at[1])


def fit_text_model(texts: list[bytes], labels: list[int]) -> TextModel | None:
    """Fit on four fifths of the rows and calibrate on the rest; None without labels of both kinds."""
    y = np.asarray(labels, float)
    apart = np.arange(len(y)) % 5 == 0
    if len(set(y[~apart])) < 2:
        return None
    w = _descend(_sparse([x for x, a in zip(texts, apart) if not a]), y[~apart])
    model = TextModel(w[:_SIZE].astype(np.float32), w[_SIZE:-1].astype(np.float32), float(w[-1]))
    held = pa.array([x for x, a in zip(texts, apart) if a], pa.binary())
    z = np.concatenate([model.raw(piece) for piece in chunks(held)])
    if len(set(y[apart])) == 2:
        model.scale, model.shift = _platt(z, y[apart])
    return model


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", rows: int = SAMPLE_ROWS) -> TextModel | None:
    """Learn from at most ``rows`` labelled documents, the same ones on every run."""
    wanted = bounded_sample(labels.select(id_column, label_column).dropna(), id_column, rows)
    found = documents.select(id_column, text_column).join(wanted, id_column).toArrow()
    order = np.argsort(np.asarray(found[id_column].to_pylist(), dtype=object), kind="stable") if len(found) else []
    texts, y = byte_texts(found[text_column]), found[label_column].to_pylist()
    return fit_text_model([texts[i] for i in order], [int(y[i] > 0) for i in order]) if len(found) else None


def apply_rules(documents: DataFrame, model: TextModel | None, id_column: str = "doc_id", text_column: str = "text",
                min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: its counts, its probability of being good, and whether it is kept.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or too
    repetitive), ``probability`` (null without a model) and ``kept``.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {', '.join(f'{n} long' for n in names)}, base_failed boolean, probability double, kept boolean"

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for rows in batches:
            for t in chunks(rows.column(1)):
                counts = rule_counts(t)
                failed = ((counts["n_words"] < min_words)
                          | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
                p = model.probability(t) if model else None
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(t.lo, t.hi - t.lo), *[pa.array(counts[n], pa.int64()) for n in names], pa.array(failed),
                     pa.array(p, pa.float64()) if model else pa.nulls(t.hi - t.lo, pa.float64()),
                     pa.array(~failed & (p >= min_probability) if model else ~failed)],
                    names=[id_column, *names, "base_failed", "probability", "kept"])

    return documents.select(id_column, text_column).mapInArrow(rules, schema)
