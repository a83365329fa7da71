"""Groups near copies of documents: consistent weighted sampling over TF-IDF shingles, banded and verified.

A document is the set of its runs of ``SHINGLE`` words, each weighted by how often it occurs and
how rare its words are in the corpus. Improved consistent weighted sampling draws one run per
sample so that two documents draw the same one with a probability equal to their weighted Jaccard
similarity. Documents that agree on a whole band of samples are candidates; their texts decide.

Word frequencies are counted over all documents in a table of fixed size, in which words share
places by hash. That table is all that every task gets to see.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import words as w
from logtally.operators.components import components
from logtally.session import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
PLACES = 1 << 16
#: Bits kept of every sample to tell unlike documents without their texts.
PLANES = 4
_SLICE = 1 << 19


def _shingles(words: w.Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and weight of every distinct shingle, by document. Shorter texts are one shingle."""
    count, weight = np.diff(words.first), np.concatenate([[0], np.cumsum(rarity[words.hash % np.uint64(PLACES)], dtype=float)])
    document, hashed, rare = [], [], []
    for n in range(1, SHINGLE + 1):
        at, each = w.starts_within(words.first, n)
        of = np.repeat(np.arange(len(count)), each)
        if n < SHINGLE:
            short = count[of] == n
            at, of = at[short], of[short]
        document.append(of)
        hashed.append(w.grams(words.hash, n)[at])
        rare.append((weight[at + n] - weight[at]) / n)
    document, hashed, rare = (np.concatenate(x) for x in (document, hashed, rare))
    own = hashed ^ w.mix(document.astype(np.uint64) + np.uint64(1))
    _, first, times = np.unique(own, return_index=True, return_counts=True)
    order = np.argsort(document[first], kind="stable")
    first, times = first[order], times[order]
    return document[first], hashed[first], rare[first] * times


@lru_cache(maxsize=1)
def _gamma() -> np.ndarray:
    """65,536 quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.linspace(0, 40, 1 << 20)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def _samples(document: np.ndarray, hashed: np.ndarray, weight: np.ndarray, count: int, samples: int) -> np.ndarray:
    """What each document draws in each sample; documents without shingles keep 0."""
    out, begins = np.zeros((count, samples), np.uint64), np.flatnonzero(np.diff(document, prepend=-1))
    if not len(begins):
        return out
    scale, log_scale, log_weight = _gamma(), np.log(_gamma()), np.log(weight).astype(np.float32)
    own, low, sign = document[begins], np.uint64(0xFFFFFFFF), np.uint32(1 << 31)
    for k in range(samples):
        draw = w.mix(hashed + np.uint64(k * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
        r, c = (draw & np.uint64(0xFFFF)).astype(np.int32), ((draw >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int32)
        shift = (draw >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        r = scale[r]
        step = np.floor(log_weight / r + shift)
        value = (log_scale[c] - r * (step - shift) - r).view(np.uint32)
        value = np.where(value & sign, ~value, value | sign).astype(np.uint64)  # sorts as the number does
        drawn = (hashed ^ (step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) & low
        out[own, k] = (np.minimum.reduceat((value << np.uint64(32)) | drawn, begins) & low) + np.uint64(1 + k)
    return out


def _keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """One key for each document and band of samples; documents without shingles keep 0."""
    out = np.zeros((len(samples), samples.shape[1] // rows), np.uint64)
    for k in range(samples.shape[1]):
        out[:, k // rows] = w.mix(out[:, k // rows] * np.uint64(3) + samples[:, k])
    return out


def _bands(document: np.ndarray, hashed: np.ndarray, weight: np.ndarray, count: int, bands: int, rows: int) -> np.ndarray:
    return _keys(_samples(document, hashed, weight, count, bands * rows), rows)


def _sketch(samples: np.ndarray) -> np.ndarray:
    """``PLANES`` numbers for each document: bit i of them comes from what it draws in sample i, of the first 64."""
    bits = w.mix(samples[:, :64])
    place = np.arange(bits.shape[1], dtype=np.uint64)
    return np.stack([(((bits >> np.uint64(p)) & np.uint64(1)) << place).sum(axis=1, dtype=np.uint64) for p in range(PLANES)], axis=1)


def _may_be_near(left: Column, right: Column, samples: int, least: float) -> Column:
    """Whether two sketches differ in no more samples than near copies do, by four standard deviations."""
    differ = reduce(Column.bitwiseOR, [F.get(left, F.lit(p)).bitwiseXOR(F.get(right, F.lit(p))) for p in range(PLANES)])
    return F.bit_count(differ) <= ceil(samples * (1 - least) + 4 * (samples * least * (1 - least)) ** 0.5)


def _similarity(left: w.Texts, right: w.Texts, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 where both have no words."""
    count = len(left.offsets) - 1
    sides = [_shingles(w.split(texts), rarity) for texts in (left, right)]
    own = np.concatenate([h ^ w.mix(d.astype(np.uint64) + np.uint64(1)) for d, h, _ in sides])
    document, weight = (np.concatenate([s[i] for s in sides]) for i in (0, 2))
    order = np.argsort(own, kind="stable")
    own, weight, document = own[order], weight[order], document[order]
    both = np.flatnonzero(own[1:] == own[:-1])
    shared = np.bincount(document[both], np.minimum(weight[both], weight[both + 1]), count)
    total = np.bincount(document, weight, count) - shared
    return shared / np.where(total > 0, total, 1)


def _sharing_rare_shingles(weighed: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of documents of different groups that may reach a similarity.

    ``weighed`` has a row for each ``shingle`` of a document ``id`` with its ``weight``, the
    document's ``total`` and its ``group``. Two documents share at least ``least / (1 + least)`` of
    their weights together if they are as similar as that. With all shingles in one order, the
    first that they share has then no more before it than the rest of either; so it is among the
    first fifth of both at a similarity of 0.8. Rare shingles come first, which few documents share:
    copies whose own changes fill that part meet nobody.
    """
    counts = weighed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    order = Window.partitionBy("id").orderBy("n", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    placed = weighed.join(counts, "shingle").withColumn("ahead", F.coalesce(F.sum("weight").over(order), F.lit(0.0)))
    slack = 1 - 1e-6
    placed = placed.where((F.col("low") != F.col("high")) & ((F.col("total") - F.col("ahead")) >= slack * least * F.col("total")))
    placed = stored(placed.select("shingle", "id", "group", "total", (F.col("total") - F.col("ahead")).alias("left")), "rare-shingles")
    # of the largest group at a shingle, documents only meet those of other groups
    largest = placed.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("most"))
    largest = stored(largest.select("shingle", F.col("most.group").alias("main")), "largest-groups")
    other = placed.join(largest, "shingle").where("group <> main").select("shingle", *[F.col(c).alias(f"{c}2") for c in ("id", "group", "total", "left")], "main")
    once = (F.col("group") == F.col("main")) | (F.col("id") < F.col("id2"))
    enough = F.least("left", "left2") >= slack * least / (1 + least) * (F.col("total") + F.col("total2"))
    pairs = placed.join(other, (placed["shingle"] == other["shingle"]) & (F.col("group") != F.col("group2")) & once & enough)
    return pairs.selectExpr("least(id, id2) a", "greatest(id, id2) b").distinct()


def grouped(docs: DataFrame, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Adds ``group_id`` and ``kept`` to documents: who are near copies, and which one to keep.

    ``group_id`` is the smallest ``doc_id`` that a document reaches over near copies, itself
    included; ``kept`` marks that document. Near copies have a weighted Jaccard similarity of
    ``least`` or more. At 0.8 the bands miss about 2 pairs in 10,000, and fewer above. Equal texts
    are near copies of each other; a null text is an empty one, and texts without words are near
    copies only of equal texts.

    Documents that agree on a band form a bucket. First all are verified against the most central
    one of their bucket, which meets most others over all bands, if the samples leave room for
    ``least``; that passes over fewer than 1 near pair in 10,000. This links most copies of one
    original. Where a bucket still holds several groups, its documents are compared across groups
    if they share one of their rarest shingles, as all near copies do. So the comparisons grow with
    the number of copies, and not with its square.

    Rows that share a ``doc_id`` are one document and stay or go together. A null ``doc_id`` is
    replaced by a number above 2^62 made from the text. Columns named like the new ones are
    replaced.
    """
    new = ("group_id", "kept")
    text = F.coalesce("text", F.lit(""))
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64(text), F.lit(1 << 61)))
    keyed = docs.select(own.alias("id"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, documents = np.zeros(PLACES, np.int64), len(batch)
            for texts in w.slices(batch.column("text")):
                words = w.split(texts)
                places = np.unique(words.document() * PLACES + (words.hash % np.uint64(PLACES)).astype(np.int64))
                found += np.bincount(places % PLACES, minlength=PLACES)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], documents))], ["place", "n"])

    counts = keyed.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    place, n = (counts.column(c).to_numpy() for c in ("place", "n"))
    total, frequency = int(n[place == -1].sum()), np.zeros(PLACES)
    frequency[place[place >= 0]] = n[place >= 0]
    rarity = docs.sparkSession.sparkContext.broadcast(np.log(1 + (total + 1) / (frequency + 1)).astype(np.float32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column("text"), _SLICE):
                samples = _samples(*_shingles(w.split(texts), rarity.value), len(texts.offsets) - 1, bands * rows)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.view(np.int64).ravel())) for x in (_keys(samples, rows), _sketch(samples))]
                yield pa.RecordBatch.from_arrays([batch.column("id")[texts.rows], batch.column("digest")[texts.rows], *lists], ["id", "digest", "keys", "sketch"])

    signed = keyed.withColumn("digest", F.unhex(F.md5("text"))).select("id", "digest", "text").mapInArrow(sign, "id long, digest binary, keys array<long>, sketch array<long>")
    signed = stored(signed, "signatures")
    first = stored(signed.groupBy("digest").agg(F.min("id").alias("first")), "distinct-texts")
    copies = stored(signed.select("id", "digest").join(first, "digest").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")), "copies")

    keys = signed.where(F.element_at("keys", 1) != 0).join(first, F.col("id") == F.col("first"), "left_semi").select("id", "sketch", F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    members = stored(keys.join(shared, "key"), "bucket-sizes")
    members = members.join(members.groupBy("id").agg(F.sum("n").alias("mates")), "id")
    members = stored(members.select("key", "id", "sketch", "mates", F.col("id").alias("group")), "buckets")
    # texts are large and candidates grow with them, so both are sorted rather than sent everywhere
    texts = stored(keyed.join(members.select("id").distinct().hint("merge"), "id"), "candidate-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, len(batch), 100)):
                sides = [next(w.slices(part.column(c), 1 << 62)) for c in ("left", "right")]
                near = pa.array(_similarity(*sides, rarity.value) >= least)
                yield pa.RecordBatch.from_arrays([part.column("a").filter(near), part.column("b").filter(near)], ["a", "b"])

    def near(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are near copies."""
        sides = pairs.hint("merge").join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")).hint("merge"), "b")
        return stored(sides.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long"), "near-copies")

    # each document of a bucket meets the most central one
    heads = members.groupBy("key").agg(F.min(F.struct((-F.col("mates")).alias("order"), F.col("id").alias("head"), F.col("sketch").alias("own"))).alias("first")).select("key", "first.*")
    fitting = (F.col("id") != F.col("head")) & _may_be_near(F.col("own"), F.col("sketch"), min(64, bands * rows), least)
    tried = stored(members.join(heads, "key").where(fitting).selectExpr("least(id, head) a", "greatest(id, head) b").distinct(), "candidates")
    links = copies.union(near(tried))
    groups = components(links)

    # the others matter where a bucket still holds several groups
    left = members.join(heads.select("key", F.col("head").alias("id")), ["key", "id"], "left_anti").join(groups, F.col("id") == F.col("item"), "left")
    left = stored(left.select("key", "id", F.coalesce("component", "id").alias("group")), "buckets")
    split = left.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("key")
    rest = stored(left.join(split, "key", "left_semi").select("id", "group").distinct(), "open-documents")
    if not rest.isEmpty():
        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in w.slices(batch.column("text"), _SLICE):
                    document, hashed, weight = _shingles(w.split(part), rarity.value)
                    own = [batch.column(c)[part.rows].take(pa.array(document)) for c in ("id", "group")]
                    total = np.bincount(document, weight, len(part.offsets) - 1)[document]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(hashed.view(np.int64)), pa.array(weight.astype(float)), pa.array(total)], ["id", "group", "shingle", "weight", "total"])

        open_texts = texts.join(rest, "id").select("id", "group", "text")
        weighed = stored(open_texts.mapInArrow(weigh, "id long, group long, shingle long, weight double, total double"), "shingles")
        pairs = stored(_sharing_rare_shingles(weighed, least).join(tried, ["a", "b"], "left_anti"), "candidates")
        found = near(pairs)
        if not found.isEmpty():
            groups = components(links.union(found))
    rows = docs.select(F.struct("*").alias("row"), own.alias("id")).join(groups, F.col("id") == F.col("item"), "left")
    group = F.coalesce("component", "id")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], group.alias("group_id"), (group == F.col("id")).alias("kept"))
