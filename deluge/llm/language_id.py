"""Language identification with a small convolutional network over bytes.

Byte embeddings pass through filters of several widths, the strongest
response of each filter in a window of fixed length is kept, and a softmax
over those gives the languages.  The network is trained in numpy on a
bounded sample of labelled texts.  Every whole text is then cut into
windows, scored in batches on the executors, and its windows' probabilities
are averaged by their number of bytes.

A null text or one without a letter is ``und`` with score 0.  Null labels
are not learnt from; with no labelled text at all every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.llm.textscan import Texts, byte_texts, chunks

UNDETERMINED = "und"
WINDOW = 256  # bytes scored at once
SAMPLE_PER_LANGUAGE = 1000  # labelled texts to learn from, about
WIDTHS, FILTERS, SIZE = (2, 3, 4), 8, 4
_BLOCK = 64  # windows per matrix product, so that they stay in the processor's cache


class ByteNetwork:
    """The trained network; ``languages`` names its outputs in order."""

    def __init__(self, languages: list[str], seed: int = 7):
        r = np.random.default_rng(seed)
        span, out = max(WIDTHS) * SIZE, len(WIDTHS) * FILTERS
        self.languages = languages
        self.embedding = r.normal(0, 0.5, (256, SIZE)).astype(np.float32)
        self.embedding[0] = 0
        # one matrix for all widths: a filter of a smaller width has zeros in its last rows
        self.mask = np.zeros((span, out), np.float32)
        for k, width in enumerate(WIDTHS):
            self.mask[:width * SIZE, k * FILTERS:(k + 1) * FILTERS] = 1
        self.filters = (r.normal(0, 0.3, (span, out)) * self.mask).astype(np.float32)
        self.offset = np.zeros(out, np.float32)
        self.weights = r.normal(0, 0.1, (out, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at each position, for windows of WINDOW bytes."""
        n = windows.shape[1] - max(WIDTHS) + 1
        x = self.embedding[windows]
        return np.concatenate([x[:, k:k + n] for k in range(max(WIDTHS))], axis=2)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.offset, 0) @ self.weights + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        found = [np.zeros((0, len(self.languages)), np.float32)]
        reach = max(WIDTHS) - 1
        for lo in range(0, len(windows), _BLOCK):
            flat = self.embedding[windows[lo:lo + _BLOCK].ravel()].ravel()
            # every position's span is a run of the flat embeddings; those that leave a window are not pooled
            spans = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(
                np.append(flat, np.zeros(reach * SIZE, np.float32)), (reach + 1) * SIZE)[::SIZE])
            response = (self.filters.T @ spans.T).reshape(self.filters.shape[1], -1, windows.shape[1])
            found.append(self._softmax(response[:, :, :windows.shape[1] - reach].max(axis=2).T))
        return np.concatenate(found)

    def train(self, windows: np.ndarray, target: np.ndarray, epochs: int = 6, size: int = 64, rate: float = 0.003) -> None:
        """Minimise the cross-entropy in small batches with steps scaled per weight (Adam)."""
        r = np.random.default_rng(11)
        names = ["embedding", "filters", "offset", "weights", "bias"]
        state = {k: [np.zeros_like(getattr(self, k)) for _ in range(2)] for k in names}
        step = 0
        for _ in range(epochs):
            order = r.permutation(len(windows))
            for lo in range(0, len(order), size):
                step += 1
                at = order[lo:lo + size]
                for k, g in self._slopes(windows[at], target[at]).items():
                    m, v = state[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    setattr(self, k, getattr(self, k) - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))

    def _slopes(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        x = self._spans(windows)
        response = x @ self.filters
        top = response.argmax(axis=1)
        pooled = np.take_along_axis(response, top[:, None], axis=1)[:, 0]
        p = self._softmax(pooled)
        p[np.arange(len(p)), target] -= 1
        p /= len(p)
        active = np.maximum(pooled + self.offset, 0)
        back = (p @ self.weights.T) * (active > 0)
        row = np.arange(len(windows))[:, None]
        picked = x[row, top]  # window, filter, span
        to_span = back[:, :, None] * self.filters.T
        embedding = np.zeros_like(self.embedding)
        for k in range(max(WIDTHS)):
            np.add.at(embedding, windows[row, top + k], to_span[:, :, k * SIZE:(k + 1) * SIZE])
        embedding[0] = 0
        return {"embedding": embedding, "filters": np.einsum("bfs,bf->sf", picked, back) * self.mask, "offset": back.sum(axis=0),
                "weights": active.T @ p, "bias": p.sum(axis=0)}


def cut(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts (the last of each padded with zero bytes), each window's bytes, and windows per text."""
    size = np.diff(t.offsets)
    many = -(-size // WINDOW)
    first = np.concatenate([[0], np.cumsum(many)])
    out = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    for at, lo, hi in zip((first[:-1] * WINDOW).tolist(), t.offsets[:-1].tolist(), t.offsets[1:].tolist()):
        out[at:at + hi - lo] = t.data[lo:hi]
    filled = np.full(int(first[-1]), WINDOW)
    some = many > 0
    filled[first[1:][some] - 1] = (size - (many - 1) * WINDOW)[some]
    return out.reshape(-1, WINDOW), filled, many


def fit(texts: list[bytes], languages: list[str]) -> ByteNetwork | None:
    """Train on two windows of each text, its first and a middle one, and also on their short beginnings."""
    if not texts:
        return None
    names = sorted(set(languages))
    index = {name: i for i, name in enumerate(names)}
    windows, target = [], []
    for k, (text, language) in enumerate(zip(texts, languages)):
        middle = len(text) // 2
        for piece in (text[:WINDOW], text[middle:middle + WINDOW], text[middle:middle + 12 + k % 48]):
            windows.append(np.frombuffer(piece.ljust(WINDOW, b"\0"), np.uint8))
            target.append(index[language])
    network = ByteNetwork(names)
    network.train(np.stack(windows), np.array(target))
    return network


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from about ``per_language`` texts of each language, picked by a hash of their id.

    Rare languages are taken whole.  Only the middle and the beginning of a
    sampled text are gathered.
    """
    rows = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    # a row per language, so it can go to every task
    sizes = rows.groupBy(F.col(language_column).alias("language")).agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit("language")), F.lit(1_000_000)) / 1_000_000
    half = F.length(text_column) / 2
    short = F.concat(F.substring(text_column, 1, WINDOW), F.substr(F.col(text_column), F.greatest(half.cast("int"), F.lit(WINDOW)) + 1, F.lit(WINDOW)))
    picked = (rows.select(F.col(id_column).alias("id"), short.alias("text"), F.col(language_column).alias("language"), draw.alias("draw"))
              .join(F.broadcast(sizes), "language").where(F.col("draw") * F.col("n") < per_language).drop("draw", "n").toArrow())
    found = sorted(zip(map(str, picked["id"].to_pylist()), byte_texts(picked["text"]), picked["language"].to_pylist()))
    return fit([x for _, x, _ in found], [x for _, _, x in found])


def has_letter(text_column: str) -> Column:
    """Whether a text has a letter of any script; null for a null text."""
    return F.col(text_column).rlike(r"\p{L}")


def identify(documents: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (mean probability of that language) of every whole text."""
    held = documents.sparkSession.sparkContext.broadcast(network)
    kind = documents.schema[id_column].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = held.value
        names = np.array((network.languages if network else []) + [UNDETERMINED], object)
        for rows in batches:
            letters = np.asarray(rows.column(2).fill_null(False).to_numpy(zero_copy_only=False), bool)
            for t in chunks(rows.column(1)):
                windows, filled, many = cut(t)
                known = letters[t.lo:t.hi] & (many > 0) & bool(network)
                best, score = np.full(len(many), len(names) - 1), np.zeros(len(many))
                if known.any():
                    total = np.zeros((len(many), len(names) - 1))
                    np.add.at(total, np.repeat(np.arange(len(many)), many), network.probabilities(windows) * filled[:, None])
                    mean = total / np.maximum(np.diff(t.offsets), 1)[:, None]
                    best[known] = mean.argmax(axis=1)[known]
                    score[known] = np.clip(mean.max(axis=1)[known], 0, 1)
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(t.lo, t.hi - t.lo), pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=[id_column, "lang_pred", "score"])

    return documents.select(id_column, text_column, has_letter(text_column).alias("letters")).mapInArrow(predict, f"`{id_column}` {kind}, lang_pred string, score double")
