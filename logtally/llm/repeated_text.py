"""Removal of passages that occur before: every word that a repeated window of words covers.

A window is ``window`` consecutive words of one document. Grouping every window of a corpus would
move many times its text, so an exact count of fewer keys goes first. Each window is counted under the
smallest hash among its runs of ``gram`` words; equal windows share that hash, hence the count of
a cell is never below the count of any window in it. Tasks count their own cells, the counts are
merged, and a second pass groups exactly those windows whose cell was seen twice. The count can
only name too many windows, never too few. It is a table of cells spread over the cluster, about
one for seven words of text, so it grows with the corpus without being held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import words as w
from logtally.session import stored

WINDOW = 20
GRAM = 8
_OUT = ("n_words", "n_removed", "kept_text")


def _windows(words: w.Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document and cell of every window, and the hashes of all word runs behind them."""
    start, count = w.starts_within(words.first, window)
    least = w.sliding(np.minimum, w.grams(words.hash, gram), window - gram + 1)
    return start, np.repeat(np.arange(len(count)), count), least[start]


def _cell_places(words: w.Words, start: np.ndarray, cell: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Word positions whose run of words is the smallest of some window around it."""
    runs, span = w.grams(words.hash, gram), window - gram + 1
    greatest = np.zeros(len(runs) + span - 1, np.uint64)
    greatest[start + span - 1] = cell
    return np.flatnonzero((w.sliding(np.maximum, greatest, span) == runs) & (runs > 0))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def without_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Drops from each text every word covered by a window of words that also starts earlier.

    Earlier means in a row with a smaller ``doc_id``, or further ahead in the same text. All
    windows are judged on the texts as given. Returns the columns of ``docs`` and ``n_words``,
    ``n_removed`` and ``kept_text`` (the kept words joined by one space); columns of these names
    in the input are replaced. Words are runs of anything but ASCII white space.

    A null or blank text has no words and yields an empty text. Texts shorter than a window stay
    whole. A null ``doc_id`` counts as the smallest. Rows that share a ``doc_id`` are ordered by a
    hash of their texts; rows equal in both are one document and get the same result.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must be between 1 and window")
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64("text").alias("version"),
        F.col("text").alias("text"),
        F.struct(*[docs[c] for c in docs.columns if c not in ("text", *_OUT)]).alias("rest"),
    )

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in w.slices(batch.column("text")):
                words = w.split(texts)
                start, _, cell = _windows(words, window, gram)
                found.append(w.grams(words.hash, gram)[_cell_places(words, start, cell, window, gram)])
            cells, n = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([_long(cells), pa.array(np.minimum(n, 2).astype(np.int32))], ["cell", "n"])

    def name_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in ("id", "version"))
            for texts in w.slices(batch.column("text")):
                _, doc, cell = _windows(w.split(texts), window, gram)
                fresh = np.ones(len(cell), bool)
                fresh[1:] = (cell[1:] != cell[:-1]) | (doc[1:] != doc[:-1])
                doc = doc[fresh] + texts.rows.start
                yield pa.RecordBatch.from_arrays([pa.array(ids[doc]), pa.array(versions[doc]), _long(cell[fresh])], ["id", "version", "cell"])

    def suspects(batch: pa.RecordBatch) -> Iterator[tuple[w.Texts, w.Words, np.ndarray, np.ndarray]]:
        """Texts of a batch with their words, and the first word and document of each suspected window."""
        cells = batch.column("cells")
        sizes = np.nan_to_num(np.array(cells.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
        ends, flat = np.concatenate([[0], np.cumsum(sizes)]), cells.flatten().to_numpy().view(np.uint64)
        for texts in w.slices(batch.column("text")):
            words, lo, hi = w.split(texts), texts.rows.start, texts.rows.stop
            start, doc, cell = _windows(words, window, gram)
            salt = w.mix(np.arange(1, hi - lo + 1, dtype=np.uint64))
            named = flat[ends[lo] : ends[hi]] ^ np.repeat(salt, sizes[lo:hi])
            hit = np.isin(cell ^ salt[doc], named)
            yield texts, words, start[hit], doc[hit]

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in ("id", "version"))
            for texts, words, start, doc in suspects(batch):
                other = w.hashes(texts.data, words.start, words.end, seed=1)
                place = (start - words.first[doc]).astype(np.int32)
                doc = doc + texts.rows.start
                yield pa.RecordBatch.from_arrays(
                    [_long(w.grams(words.hash, window)[start]), pa.array((w.grams(other, window)[start] >> np.uint64(32)).astype(np.int64)), pa.array(ids[doc]), pa.array(versions[doc]), pa.array(place)],
                    ["key", "check", "id", "version", "place"],
                )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column("firsts")
            sizes = np.nan_to_num(np.array(firsts.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
            ends, flat = np.concatenate([[0], np.cumsum(sizes)]), firsts.flatten().to_numpy()
            total, removed, kept = [], [], []
            for texts, words, start, doc in suspects(batch):
                lo, hi = texts.rows.start, texts.rows.stop
                again = np.zeros(len(words.start) + 1, np.int64)
                again[start] = 1
                again[np.repeat(words.first[:-1], sizes[lo:hi]) + flat[ends[lo] : ends[hi]]] = 0
                again[window:] -= again[:-window].copy()
                gone = np.cumsum(again)[:-1] > 0
                sums = np.concatenate([[0], np.cumsum(gone)])[words.first]
                total.append(np.diff(words.first))
                removed.append(np.diff(sums))
                kept += _joined(texts, words, ~gone)
            new = [pa.array(np.concatenate(x or [np.empty(0, np.int64)])) for x in (total, removed)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), batch.column("text"), *new, pa.array(kept, pa.string())], ["rest", "text", *_OUT])

    cells = keyed.select("text").mapInArrow(count_cells, "cell long, n int")
    repeated = stored(cells.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell"), "repeated-cells")
    named = keyed.select("id", "version", "text").mapInArrow(name_cells, "id long, version long, cell long")
    named = named.join(repeated, "cell").groupBy("id", "version").agg(F.collect_set("cell").alias("cells"))
    named = stored(named, "documents-with-repeated-cells")
    held = keyed.join(named, ["id", "version"], "left").select("id", "version", "text", "rest", "cells")
    firsts = (
        held.mapInArrow(name_windows, "key long, check long, id long, version long, place int")
        .groupBy("key", "check")
        .agg(F.min(F.struct("id", "version", "place")).alias("first"))
        .groupBy("first.id", "first.version")
        .agg(F.collect_list("first.place").alias("firsts"))
    )
    rest = held.schema["rest"].dataType.simpleString()
    done = held.join(firsts, ["id", "version"], "left").select("text", "rest", "cells", "firsts")
    done = done.mapInArrow(keep, f"rest {rest}, text string, n_words long, n_removed long, kept_text string")
    return done.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c not in _OUT], *_OUT)


def _joined(texts: w.Texts, words: w.Words, kept: np.ndarray) -> list[str]:
    """The kept words of each document, joined by one space."""
    start, end = words.start[kept], words.end[kept]
    # every kept word and the byte after it, which becomes the space
    size = end - start + 1
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - start, size)
    data = np.append(texts.data, np.uint8(32))[at]
    data[ends[1:] - 1] = 32
    count = np.concatenate([[0], np.cumsum(kept)])[words.first]
    whole = data.tobytes()
    return [whole[ends[a] : max(ends[a], ends[b] - 1)].decode() for a, b in zip(count[:-1], count[1:])]
