"""Scores the quality of documents with gradient-boosted trees over statistics of their whole texts.

The statistics are found for all documents of a batch at once. Trees are learned from histograms
of them, over a bounded sample of labelled documents, and every tree is complete, so a forest is
three flat arrays and scoring takes one step for each level of depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import words as w

#: Labelled documents that a model is fitted on, at most about so many.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2
_KINDS = np.full(256, 7, np.int8)
for _kind, _bytes in enumerate((b"\t\x0b\x0c\r ", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?")):
    _KINDS[np.frombuffer(_bytes, np.uint8)] = _kind
_KINDS[128:] = 8
_SIGN = (_KINDS >= 5) & (_KINDS < 8)


def statistics(texts: w.Texts) -> np.ndarray:
    """One row of numbers for each text, over the whole of it; all zero for an empty text."""
    kinds, length = _KINDS[texts.data], np.maximum(np.diff(texts.offsets), 1)
    per_text = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at]).astype(float)
    shares = [per_text(kinds == k, texts.offsets) / length for k in range(9)]
    words = w.split(texts)
    n = np.maximum(np.diff(words.first), 1)
    document = words.document()
    size = words.end - words.start
    again = np.zeros(len(size), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (document[1:] == document[:-1])
    own = np.zeros(len(size), bool)
    own[np.unique(words.hash ^ w.mix(document.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = True
    last, first = (texts.data[words.end - 1], texts.data[words.start]) if len(size) else (texts.data, texts.data)
    lines = per_text(kinds == 1, texts.offsets) + 1
    counted = [again, own, size == 1, size > 12, _SIGN[last], _SIGN[first], _KINDS[first] == 3, size]
    filled = np.diff(words.first) > 0
    return np.column_stack([*shares, *[per_text(x, words.first) / n for x in counted], np.log1p(np.diff(texts.offsets)), np.log1p(n) * filled, n / lines * filled])


class Forest(NamedTuple):
    """Complete trees as arrays: the statistic and bound of every inner node, the value of every leaf."""

    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS, rate: float = RATE) -> Forest:
    """Boosts trees on the logistic loss. With a single class or no rows the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    feature, bound, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Forest(feature[:0], bound[:0], leaf[:0], base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])])
    columns, total = np.arange(x.shape[1]) * bins, np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * (bins * x.shape[1]) + columns + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, x.shape[1]), count * bins * x.shape[1]).reshape(count, x.shape[1], bins) for v in (slope, curve)]
            left = [np.cumsum(s, axis=2)[:, :, :-1] for s in sums]
            right = [s.sum(axis=2, keepdims=True) - a for s, a in zip(sums, left)]
            gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
            best = gain.reshape(count, -1).argmax(axis=1)
            feature[t, first : first + count] = best // (bins - 1)
            bound[t, first : first + count] = edges[best % (bins - 1), best // (bins - 1)]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > bound[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + 1)
        total += leaf[t, at]
    return Forest(feature, bound, leaf, base)


def learned(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Forest:
    """Fits a model of ``labels`` (``doc_id``, ``label`` 0 or 1) on the texts of ``docs``.

    About ``sample`` labelled documents at most are used, chosen by a hash of ``doc_id``. Their
    statistics, about 20 numbers each, are all that reaches the driver. Null labels and ids count
    for nothing.
    """
    known = labels.where("label is not null and doc_id is not null").select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column("text")):
                x = statistics(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("label")[texts.rows], lists], ["label", "x"])

    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("label", "text").mapInArrow(measure, "label int, x array<double>").toArrow()
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.empty((0, 1))
    y = rows.column("label").to_numpy().astype(float) if len(rows) else np.empty(0)
    order = np.lexsort([*x.T, y])
    return fit(x[order], y[order])


def with_scores(docs: DataFrame, model: Forest) -> DataFrame:
    """Adds ``score``, the probability that a document has label 1, from its whole text.

    A null text is an empty one and gets the score that the model gives to a text without
    characters. A column named ``score`` in the input is replaced.
    """
    packed = docs.select(F.col("text").alias("text"), F.struct(*[docs[c] for c in docs.columns if c not in ("text", "score")], F.lit(0).alias("_")).alias("rest"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(statistics(texts)) for texts in w.slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.empty(0)]))], ["text", "rest", "score"])

    kind = packed.schema["rest"].dataType.simpleString()
    done = packed.mapInArrow(score, f"text string, rest {kind}, score double")
    return done.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c != "score"], "score")
