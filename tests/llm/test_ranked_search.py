import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logtally.llm import ranked_search


def by_hand(items, docs, best=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(words(t))) for i, t in docs]
    df = Counter(term for _, c in counts for term in c)
    N, L = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = set()
    for item, text in set(items):
        scores = []
        for i, c in counts:
            if c:
                m = 100 - 75 + (75 * sum(c.values()) * N) // L
                score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in words(text) if t in c)
                if score > 0:
                    scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)}
    return out


def test_scores_equal_those_of_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD", 64)
    monkeypatch.setattr(ranked_search, "BLOCK", 7)
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "The", "of", f"w{int(rng.paretovariate(0.6)) % 3000}", "É", "é", "a-b", "x_1", "\n", "日本"])
    text = lambda most: " ".join(word() for _ in range(rng.randrange(most)))
    docs = [(i, text(80)) for i in range(900)] + [(900 + i, "the same text again w7") for i in range(60)] + [(990, None), (991, ""), (992, "of " * 50_000)]
    items = [(i, text(30)) for i in range(40)] + [(40, None), (41, "nowhere"), (42, "w7 w7 again"), (42, "w7 w7 again"), (None, "same text")]
    got = ranked_search.ranked(spark.createDataFrame(items, "item_id long, text string").withColumn("item", F.lit("x")),
                               spark.createDataFrame(docs, "doc_id long, text string").repartition(6).withColumn("of", F.lit(1)))
    assert {tuple(r) for r in got.collect()} == by_hand(items, docs)


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.ranked(items.limit(0), docs).count() == 0
    assert ranked_search.ranked(items, docs.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.ranked(items, docs).collect()] == list(by_hand([(1, "a")], [(1, "a b")]))
