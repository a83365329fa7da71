import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.llm.mixing import mixed, repeated


def docs_of(spark, sizes):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame([*rows, (-1, None, "a"), (-2, " \n", None)], "doc_id long, text string, source string").repartition(4)


def by_hand(sizes, weights, share, most):
    """Targets by repeated resharing of what the held sources can't take."""
    total, held = share * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        left = total - sum(held.values())
        targets = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t >= most * sizes[s]}
        if not over:
            return targets | held
        held |= over


def test_targets_and_repeats(spark):
    docs = docs_of(spark, {"a": 900, "b": 40, "é": 30, None: 200})
    weights = {"a": 3.0, "b": 1.0, "é": 2.0, None: 3.0}
    mix = mixed(docs, spark.createDataFrame(list(weights.items()), "source string, weight double")).cache()
    rows = mix.collect()
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in weights}
    want = by_hand(sizes, weights, 1.5, 2.0)
    for s in weights:
        own = [r for r in rows if r.source == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in own) - want[s]) <= 3
    assert len(rows) == 1172 and all(0 <= r.taken <= 2 * r.size for r in rows)
    out = repeated(mix)
    assert out.columns == docs.columns
    known, times = {r.doc_id: r for r in rows}, Counter()
    for r in out.collect():
        assert r.text == known[r.doc_id].text
        times[r.doc_id] += 1
    assert all(abs(times[i] * r.size - r.taken) < r.size for i, r in known.items() if r.size)
    assert abs(sum(times[i] * r.size for i, r in known.items()) - sum(r.taken for r in rows)) < 200


def test_clashing_columns_repeated_rows_and_empty_table(spark):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    docs = spark.createDataFrame([(1, "x y", "a", 5), (1, "x y", "a", 5)], "doc_id long, text string, source string, draw int")
    rows = mixed(docs.withColumn("size", F.lit("old")), weights).collect()
    assert rows[0] == rows[1] and rows[0].taken == 3 and rows[0].draw == 5 and rows[0]["size"] == 2
    assert mixed(docs.limit(0), weights).count() == 0
    assert mixed(docs.withColumn("text", F.lit(None).cast("string")), weights).agg(F.sum("taken")).first()[0] == 0
