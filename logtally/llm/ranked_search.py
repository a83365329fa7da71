"""Ranks documents for many queries at once, with the words of the queries dealt to successive owners.

Documents are cut into shards, and every block of queries sends a bundle to each shard. A bundle
carries a sparse score for each query and document it has met. It passes the owners of the words
one after the other, rare words first, and each owner adds what its words contribute. Whatever can
no longer reach a query's best documents is dropped on the way, so the common words, which nearly
all documents have, meet few of them. Scores are whole numbers and don't depend on the order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import words as w
from logtally.session import stored

#: The owner of a word depends on the part of all documents that have it.
OWNERS = (0.01, 0.1)
#: Documents in a shard, and queries in a block, are about so many at most.
SHARD, BLOCK = 4096, 256
#: Words share so many places by hash in the tables that every task gets.
PLACES = 1 << 20
#: A word adds less than its weight times this to a score.
HIGHEST = 1_000_000
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _lists(first: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))


def _counted(wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to texts their number of words, and the distinct words (as hashes) with how often each occurs.

    Of a text's distinct words only those in a wanted place are listed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column("text")):
                found = w.split(texts, _LETTERS, _LOWER[texts.data])
                document, term = found.document(), found.hash
                if wanted is not None:
                    kept = wanted[term % np.uint64(PLACES)]
                    document, term = document[kept], term[kept]
                order = np.lexsort((term, document))
                document, term = document[order], term[order]
                fresh = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (document[1:] != document[:-1]))[: len(term)])
                times = np.diff(np.append(fresh, len(term)))
                first = np.searchsorted(document[fresh], np.arange(len(texts.offsets)))
                rest = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(np.diff(found.first), pa.int64()), _lists(first, term[fresh].view(np.int64)), _lists(first, times)],
                    [*rest.schema.names, "n", "terms", "times"])

    return count


def _values(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each value of a list column, and the values."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _adding(best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's step: adds what its words contribute to the bundles of a shard."""
    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        rows, (has, docs), scores = len(bundles), _values(bundles["docs"]), _values(bundles["scores"])[1]
        of = postings["of"].to_numpy()
        every = np.union1d(docs, of)
        (query, term), weight = _values(bundles["terms"]), _values(bundles["weights"])[1]
        total = np.zeros((rows, len(every)), np.int64)
        total[has, np.searchsorted(every, docs)] = scores
        known = np.unique(term)
        (document, met), adds = _values(postings["terms"]), _values(postings["adds"])[1]
        if len(known) and len(met):
            at = np.minimum(np.searchsorted(known, met), len(known) - 1)
            own = known[at] == met
            document, at, adds = np.searchsorted(every, of)[document[own]], at[own], adds[own]
            # doubles are exact up to 2^53, and their products far quicker
            kind = np.float64 if np.bincount(query, weight, rows).max() * HIGHEST < 2**53 else np.int64
            order = np.argsort(at, kind="stable")
            document, at, adds = document[order], at[order], adds[order]
            place = np.searchsorted(known, term)
            for low in range(0, len(known), 512):
                size = min(512, len(known) - low)
                here, a = (place >= low) & (place < low + size), slice(*np.searchsorted(at, (low, low + size)))
                by_query, by_document = np.zeros((rows, size), kind), np.zeros((size, len(every)), kind)
                by_query[query[here], place[here] - low] = weight[here]
                by_document[at[a] - low, document[a]] = adds[a]
                total += (by_query @ by_document).astype(np.int64)
        ahead = bundles["ahead"].to_numpy()
        floor = np.partition(total, len(every) - best, axis=1)[:, len(every) - best] if len(every) >= best else np.zeros(rows, np.int64)
        query, column = np.nonzero((total > 0) & (total + ahead[:, None] >= floor[:, None]))
        first = np.searchsorted(query, np.arange(rows + 1))
        return pa.table({"item": bundles["item"], "block": bundles["block"], "shard": bundles["shard"], "docs": _lists(first, every[column]), "scores": _lists(first, total[query, column])})

    return add


def ranked(queries: DataFrame, docs: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for every query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns are
    left out. Words are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is
    lower-cased. A word of the query adds ``weight * (10^9 * times div (1000 * times + 8 * length))``
    each time the query has it: the weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for
    ``df`` of ``N`` documents with the word, and the length is 25 plus 75 times the document's
    words by those of the average document, rounded down. Only scores above 0 count; equal ones
    are in order of ``doc_id``.

    A null text has no words; documents without words don't count in ``N``. Equal rows of
    ``queries`` are one query. Documents that share a ``doc_id`` are ranked one by one. Words are
    compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    kind = lambda df, c: df.schema[c].dataType.simpleString()
    lists = "n long, terms array<long>, times array<long>"
    items = queries.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id())
    items = stored(items.mapInArrow(_counted(None), f"item_id {kind(queries, 'item_id')}, item long, {lists}"), "queries")
    terms = items.select("item", F.explode(F.arrays_zip("terms", "times")).alias("t")).select("item", "t.*")
    place = F.expr(f"cast(mod(mod(terms, {PLACES}) + {PLACES}, {PLACES}) as int)")
    wanted = np.zeros(PLACES, bool)
    wanted[terms.select(place.alias("place")).distinct().toArrow().column("place").to_numpy()] = True
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("of"), "text")
    found = stored(rows.mapInArrow(_counted(wanted), f"doc_id {kind(docs, 'doc_id')}, of long, {lists}"), "word-counts")
    total, length, every = found.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n"), F.count(F.lit(1))).first()

    usual = found.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * F.lit(total) + 2) / (2.0 * F.col("df") + 1))).cast("long") * F.col("times")
    terms = stored(terms.join(usual, "terms").select("item", "terms", "df", weight.alias("weight"), place.alias("place")), "query-words")
    share = F.max("df") / F.lit(max(total, 1))
    owner = F.when(share < OWNERS[0], 0).when(share < OWNERS[1], 1).otherwise(2)
    # words that share a place have one owner
    owners = stored(terms.groupBy("place").agg(owner.cast("int").alias("owner")), "word-owners")
    owned, table = np.full(PLACES, -1, np.int8), owners.toArrow()
    owned[table.column("place").to_numpy()] = table.column("owner").to_numpy()
    terms = terms.join(owners, "place")

    def postings(stage: int) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (row, term), times = _values(batch.column("terms")), _values(batch.column("times"))[1]
                own = owned[term.view(np.uint64) % np.uint64(PLACES)] == stage
                row, term, times = row[own], term[own], times[own]
                size = 25 + 75 * batch.column("n").to_numpy() * total // length
                first = np.searchsorted(row, np.arange(len(batch) + 1))
                adds = 1_000_000_000 * times // (1000 * times + 8 * size[row])
                yield pa.RecordBatch.from_arrays([batch.column("of"), _lists(first, term), _lists(first, adds)], ["of", "terms", "adds"])

        picked = found.where("n > 0").select("of", "n", "terms", "times").mapInArrow(pick, "of long, terms array<long>, adds array<long>")
        return picked.where(F.size("terms") > 0)

    shards = max(1, -(-every // SHARD))
    blocks = max(1, -(-items.count() // BLOCK))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.array().cast("array<long>")
    bundles = items.select("item", block.alias("block"), spread(shards).alias("shard"), none.alias("docs"), none.alias("scores"))
    for stage in range(len(OWNERS) + 1):
        ahead = F.coalesce(F.sum(F.when(F.col("owner") > stage, F.col("weight"))), F.lit(0)) * HIGHEST
        own = F.collect_list(F.when(F.col("owner") == stage, F.struct("terms", "weight")))
        asked = terms.groupBy("item").agg(own.alias("own"), ahead.alias("ahead")).select("item", F.col("own.terms").alias("terms"), F.col("own.weight").alias("weights"), "ahead")
        sent = postings(stage).select(spread(blocks).alias("block"), F.pmod(F.xxhash64("of"), F.lit(shards)).cast("int").alias("shard"), "of", "terms", "adds")
        bundles = bundles.join(asked, "item").groupBy("block", "shard").cogroup(sent.groupBy("block", "shard")).applyInArrow(
            _adding(best), "item long, block int, shard int, docs array<long>, scores array<long>")
    scores = bundles.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("s")).select("item", F.col("s.docs").alias("of"), F.col("s.scores").alias("score"))
    scores = scores.join(found.select("of", "doc_id"), "of")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "of")
    top = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
