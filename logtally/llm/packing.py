"""Packs documents into training sequences of one length, in order, with cuts where they hurt least.

The texts of a partition form one stream of token ids. Every document or sentence end is a place
to cut. Dynamic programming picks the cuts: the cost of a sequence is its padding, plus a penalty
if it ends inside a document. A cut at b after a cut at a costs ``length - (b - a)``, so the best a
is the smallest ``cost(a) + a`` among the places at most ``length`` before b. A monotone queue
hands that over in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logtally.llm import words as w
from logtally.llm.tokens import encoder

LENGTH = 2048
SENTENCE_PENALTY = 16
FORCED_PENALTY = 64
FORCED_STEP = 256
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_cuts(place: np.ndarray, penalty: np.ndarray, length: int, last: bool) -> list[int]:
    """The cheapest cuts among ascending places, the first of which is where the stream begins.

    Neighbouring places are at most ``length`` apart. With ``last`` the stream ends at the last
    place; else the final cut is the one from which the stream goes on best.
    """
    places, penalties = place.tolist(), penalty.tolist()
    queue, came = deque([(places[0], 0)]), [0] * len(places)
    for j in range(1, len(places)):
        b = places[j]
        while places[queue[0][1]] < b - length:
            queue.popleft()
        value, came[j] = queue[0]
        value += length + penalties[j]  # cost(b) + b: the padding's - b and the + b cancel out
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    j = len(places) - 1 if last else queue[0][1]
    cuts = [j]
    while j:
        j = came[j]
        cuts.append(j)
    return [places[i] for i in reversed(cuts)]


def _places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the penalty of each place; long gaps get extra places."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[1:][ends_sentence[ids]] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[[0, -1]] = 0
    place = np.flatnonzero(penalty >= 0)
    step = min(FORCED_STEP, length)
    extra = (np.diff(place) - 1) // step
    if extra.any():
        shift = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        penalty[np.repeat(place[:-1], extra) + shift * step] = FORCED_PENALTY
        place = np.flatnonzero(penalty >= 0)
    return place, penalty[place]


def _tail(rest: int, length: int) -> list[int]:
    """Lengths of the last sequences: powers of two need no padding, if that takes few cuts."""
    parts = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return parts if length - rest > FORCED_PENALTY * (len(parts) - 1) else [rest]


def packed(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """Cuts all documents into pieces and lays the pieces into sequences of at most ``length`` ids.

    A document is the ids of ``text`` and then ``end_id``. Returns one row for each piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``doc_tokens`` (ids of the
    whole document), ``sequence_id``, ``offset`` (place in the sequence, without gaps from 0) and
    ``ids`` (little-endian unsigned 32-bit numbers). Pieces keep the order in which a partition
    holds the documents, and no row leaves its partition. ``tokenizer`` is the path of a
    ``tokenizers`` JSON file that all executors can read.

    A null or empty text is a document of one id. Rows that share a ``doc_id`` are packed each on
    their own. Other columns play no part. An empty table has no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, made = encoder(tokenizer), TaskContext.get().partitionId() << 32
        ends_sentence = np.append(code.file.ends_sentence, False)
        ids, doc, total, done = np.empty(0, np.uint32), np.empty(0, object), np.empty(0, np.int64), 0
        # what waits to be packed: the ids, and for each document its key, size and ids already packed
        for batch in batches:
            for texts in w.slices(batch.column("text")):
                found = code.encode(texts)
                sums = np.concatenate([[0], np.cumsum(found.count)])[found.spans.first]
                fresh = np.insert(found.ids, sums[1:], end_id).astype(np.uint32)
                keys = np.array(batch.column("doc_id")[texts.rows].to_pylist(), object)
                ids, doc, total = np.concatenate([ids, fresh]), np.append(doc, keys), np.append(total, np.diff(sums) + 1)
                ends = np.cumsum(total) - done
                cuts = best_cuts(*_places(ids, ends, ends_sentence, length), length, last=False)
                if len(cuts) > 1:
                    yield _pieces(ids, doc, total, done, np.array(cuts), made)
                    made += len(cuts) - 1
                    left = int(np.searchsorted(ends, cuts[-1], side="right"))
                    done = int(cuts[-1] - (ends[left - 1] if left else -done))
                    ids, doc, total = ids[cuts[-1] :], doc[left:], total[left:]
        if len(ids):
            ends = np.cumsum(total) - done
            cuts = best_cuts(*_places(ids, ends, ends_sentence, length), length, last=True)
            cuts[-1:] = (cuts[-2] + np.cumsum(_tail(cuts[-1] - cuts[-2], length))).tolist()
            yield _pieces(ids, doc, total, done, np.array(cuts), made)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)


def _pieces(ids: np.ndarray, doc: np.ndarray, total: np.ndarray, done: int, cuts: np.ndarray, made: int) -> pa.RecordBatch:
    """One row for each part of a document between two cuts."""
    begins = np.cumsum(total) - total - done
    start = np.union1d(cuts[:-1], begins[(begins > 0) & (begins < cuts[-1])])
    end = np.append(start[1:], cuts[-1])
    of, sequence = np.searchsorted(begins, start, side="right") - 1, np.searchsorted(cuts, start, side="right") - 1
    raw = ids.astype("<u4").tobytes()
    columns = [start - begins[of], end - start, total[of], made + sequence, start - cuts[sequence]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[of].tolist(), pa.int64()), *map(pa.array, columns), pa.array([raw[4 * a : 4 * b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
