"""A quality classifier: gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics from a bounded sample
of labelled documents, and kept as flat arrays: all documents of a batch walk
down a tree together, one array lookup a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000

TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.15
#: Added to each leaf's weight, so that leaves of few rows stay near 0.
SMOOTHING = 1.0

#: A document is good from this score on.
THRESHOLD = 0.7

#: Kinds of bytes whose shares of the text are statistics.
KINDS = [
    *(bytes(range(a, b + 1)) for a, b in ((0x61, 0x7A), (0x41, 0x5A), (0x30, 0x39), (0x80, 0xFF), (0x00, 0x08), (0x0E, 0x1F))),
    *(bytes([b]) for b in b" \n\t.,;:!?-_'\"()[]{}<>/\\|@#$%&*+=^~`"),
]


def statistics(text: str | None) -> list[float]:
    """What the classifier sees of a text: sizes, shares and repetition."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, m = max(1, len(data)), max(1, len(words))
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        len(data) / m,
        len(set(words)) / m,
        len(set(lines)) / len(lines),
        len(data) / len(lines),
        *(counts[list(kind)].sum() / n for kind in KINDS),
    ]


@dataclass
class Trees:
    """Complete trees of equal depth; the children of node i are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    value: np.ndarray  # (trees, leaves)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for the logistic loss.  Without rows every score is 0.5."""
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if not len(y) or y.min() == y.max():
        return model
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
    features, total = len(cuts), np.full(len(y), model.base)
    cuts = np.hstack([cuts, np.full((features, 1), np.inf)])
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (node - first) * BINS + binned
            sums = [np.stack([np.bincount(c, v, nodes * BINS) for c in cell]).reshape(features, nodes, BINS) for v in (slope, weight)]
            (g, h), (gs, hs) = [s.cumsum(2) for s in sums], [s.sum(2, keepdims=True) for s in sums]
            gain = g**2 / (h + SMOOTHING) + (gs - g) ** 2 / (hs - h + SMOOTHING) - gs**2 / (hs + SMOOTHING)
            best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(1)
            feature[first : first + nodes], cut = best // BINS, best % BINS
            threshold[first : first + nodes] = cuts[best // BINS, cut]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > cut[node - first])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + SMOOTHING)
        total += value[leaf]
        grown.append((feature, threshold, value))
    model.feature, model.threshold, model.value = map(np.stack, zip(*grown, strict=True))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """The classifier for ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``.

    It is fitted on the ``sample`` labelled documents whose ids have the
    smallest hashes, so that no table size changes what the driver holds.
    Rows without a label or a document count for nothing.
    """
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"x": pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64())), "y": batch["label"]})

    rows = texts.select("text", "label").mapInArrow(measure, "x array<double>, y double").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(statistics(None)))
    # Sums of the same rows in another order could tip a split.
    order = np.lexsort([rows["y"].to_numpy(), *x.T])
    return fit(x[order], rows["y"].to_numpy()[order])


def quality_score(text: Column | str, model: Trees) -> Column:
    """The probability that a text is good.  Null texts are scored as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in texts]))) if len(texts) else pd.Series(dtype=float)

    return score(text)


def keep_good(docs: DataFrame, model: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose texts score ``threshold`` or more, all columns
    unchanged.  Every row is judged by its text alone."""
    return docs.filter(quality_score("text", model) >= threshold)
