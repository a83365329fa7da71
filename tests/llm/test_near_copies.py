import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from logtally.llm import words as w
from logtally.llm.near_copies import PLACES, _bands, _shingles, _similarity, grouped


def texts(*values):
    import pyarrow as pa

    return next(w.slices(pa.array(values), 1 << 62))


def jaccard(a, b):
    """Similarity of two texts when all words are equally rare."""
    a, b = (Counter(tuple(x.split()[i : i + 5]) for i in range(max(1, len(x.split()) - 4))) for x in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def edited(rng, text, edits, by=lambda rng: f"new{rng.randrange(10**6)}"):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = by(rng)
    return " ".join(words)


def test_similarity_and_sampling_agree():
    rng, flat = random.Random(8), np.ones(PLACES, np.float32)
    one = " ".join(f"w{rng.randrange(150)}" for _ in range(400))
    pairs = [(one, edited(rng, one, e)) for e in (1, 5, 10, 30)] + [("a b", "a b"), ("a b", "a c"), ("x " * 50, "x " * 60)]
    got = _similarity(texts(*[a for a, _ in pairs]), texts(*[b for _, b in pairs]), flat)
    assert np.allclose(got, [jaccard(a, b) for a, b in pairs])
    keys = [_bands(*_shingles(w.split(texts(*x)), flat), len(pairs), 2000, 1) for x in zip(*pairs)]
    assert np.abs((keys[0] == keys[1]).mean(axis=1) - got).max() < 0.05


def test_finds_planted_groups_and_leaves_others(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for i in range(400):
        base = " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 400)))
        first = len(rows)
        for copy in range(rng.choice([1, 1, 1, 2, 3]) if i else 600):
            want[len(rows)] = first
            rows.append((len(rows), base if copy % 5 == 4 or not copy else edited(rng, base, 1), copy))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(7)
    got = {r.doc_id: r.group_id for r in grouped(docs).collect()}
    assert got == want


def test_copies_edited_independently_stay_with_their_original(spark):
    rng = random.Random(4)
    base = " ".join(f"w{i}" for i in range(600))
    copies = [edited(rng, base, 10, lambda rng: f"w{rng.randrange(600)}") for _ in range(500)]
    near = [jaccard(base, c) for c in copies]
    assert 0.83 < min(near) and sum(near) / 500 < 0.87 and jaccard(copies[0], copies[1]) < 0.78
    docs = spark.createDataFrame([(i, c) for i, c in enumerate([*copies[:300], base, *copies[300:]])], "doc_id long, text string").repartition(5)
    assert {r.group_id for r in grouped(docs).collect()} == {0}


def test_odd_rows(spark):
    long = " ".join(map(str, range(50_000)))
    rows = [(1, None), (2, ""), (3, " "), (4, "a"), (5, "a"), (6, "a b c"), (7, "a b d"), (8, long), (9, long + " x"), (None, "z z"), (None, "y"), (10, "z z"), (10, "z z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text): (r.group_id, r.kept) for r in grouped(docs).collect()}
    assert [got[r][0] for r in rows[:9]] == [1, 1, 3, 4, 4, 6, 7, 8, 8]
    assert got[None, "z z"] == (10, False) and got[10, "z z"] == (10, True) and got[None, "y"][1]
    assert grouped(docs.limit(0)).withColumn("x", F.lit(1)).count() == 0
