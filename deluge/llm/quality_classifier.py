"""Quality classifier: gradient-boosted trees over document statistics.

The statistics of every whole text are counted once in Arrow batches and
written.  Trees are grown on histograms of a bounded sample of labelled
rows, stored as flat arrays of complete trees, and applied to all rows by
stepping through the levels for a whole batch at once.

A null text counts as empty; its statistics are zeros and it is scored like
any other row.  Null labels are not learnt from.  Without labels the score
is 0.5; with labels of one kind only it is close to that kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.corpus import bounded_sample, written
from deluge.llm.textscan import chunks
from deluge.llm.textstats import STATISTICS, statistics

SAMPLE_ROWS = 20_000  # labelled rows to learn from, at most
TREES, DEPTH, BINS, RATE, MIN_WEIGHT = 80, 4, 64, 0.15, 1.0


@dataclass
class Forest:
    """Complete trees of one depth: split column and threshold per inner node, value per leaf."""

    start: float
    column: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Score all rows of ``x``: each level moves every row to the left or right child of its node."""
        z = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.column.shape[1]
        for column, threshold, leaf in zip(self.column, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, column[node]] > threshold[node])
            z += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS,
         rate: float = RATE, ridge: float = 1.0) -> Forest:
    """Boost complete trees on the logistic loss, choosing splits from per-node histograms of binned columns."""
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(width)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    z = np.full(n, start)
    inner = 2**depth - 1
    column, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    slot = binned + np.arange(width) * bins
    for k in range(trees):
        p = 1 / (1 + np.exp(-z))
        g, h = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            base, many = 2**level - 1, 2**level
            at = ((node - base)[:, None] * (width * bins) + slot).ravel()
            gs, hs = (np.bincount(at, weights=np.repeat(v, width), minlength=many * width * bins)
                      .reshape(many, width, bins).cumsum(axis=2) for v in (g, h))
            all_g, all_h = gs[:, :, -1:], hs[:, :, -1:]
            gain = gs**2 / (hs + ridge) + (all_g - gs)**2 / (all_h - hs + ridge) - all_g**2 / (all_h + ridge)
            gain[(hs < MIN_WEIGHT) | (all_h - hs < MIN_WEIGHT)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(many, -1).argmax(axis=1)
            useful = gain.reshape(many, -1)[np.arange(many), best] > 1e-9
            column[k, base:base + many] = best // bins
            threshold[k, base:base + many] = np.where(useful, edges[np.minimum(best % bins, bins - 2), best // bins], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), column[k, node]] > threshold[k, node])
        total_g, total_h = (np.bincount(node - inner, weights=v, minlength=inner + 1) for v in (g, h))
        leaf[k] = -rate * total_g / (total_h + ridge)
        z += leaf[k, node - inner]
    return Forest(start, column, threshold, leaf)


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``STATISTICS`` (an array of doubles) of every whole text."""
    kind = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for t in chunks(rows.column(1)):
                x = statistics(t)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(t.lo, t.hi - t.lo),
                     pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())],
                    names=[id_column, "stats"])

    return documents.select(id_column, text_column).mapInArrow(scan, f"`{id_column}` {kind}, stats array<double>")


def classify(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label_column: str = "quality", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document, having learnt from at most ``rows`` of the given labels.

    Returns the id and ``score``, the probability that the label is 1.
    """
    stats = written(document_statistics(documents, id_column, text_column), "text-statistics")
    wanted = bounded_sample(labels.select(id_column, F.col(label_column).cast("int").alias("label")).dropna(), id_column, rows)
    found = stats.join(wanted, id_column).orderBy(id_column, "stats").toPandas()
    forest = None
    if len(found):
        forest = grow(np.stack(found["stats"].to_numpy()), (found["label"].to_numpy() > 0).astype(float))
    held = documents.sparkSession.sparkContext.broadcast(forest)
    kind = documents.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = held.value
        for part in batches:
            x = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(part), len(STATISTICS))
            p = forest.probability(x) if forest else np.full(len(part), 0.5)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p)], names=[id_column, "score"])

    return stats.mapInArrow(score, f"`{id_column}` {kind}, score double")
