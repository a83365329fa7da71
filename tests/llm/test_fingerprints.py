import random

from pyspark.sql import functions as F

from logtally.llm.fingerprints import INNER, RUN, fingerprint, likeness, with_anchors


def test_anchors_do_not_depend_on_context(spark):
    rng = random.Random(2)
    passage = [f"w{rng.randrange(900)}" for _ in range(300)]
    rows = [(0, " ".join(passage)), (1, "a b c " + "\n".join(passage) + " d"), (2, " ".join(f"v{rng.randrange(900)}" for _ in range(300)))]
    one, two, other = (r.anchors for r in sorted(with_anchors(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    moved = {(a.start + 3, a["hash"]) for a in one}
    assert moved <= {(a.start, a["hash"]) for a in two} and len(two) - len(one) <= 4
    assert not {a["hash"] for a in one} & {a["hash"] for a in other}
    # a window of runs always has one, and about 2 in RUN - INNER + 1 runs are chosen
    assert 0.25 < len(one) / (300 - RUN + 1) < 0.42 and INNER < RUN


def test_likeness(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(2000)]
    rows = [(0, " ".join(base), " ".join(base)), (1, " ".join(base), " ".join(base[:1000] + [f"x{rng.random()}" for _ in range(1000)])),
            (2, " ".join(base), "z " * 50), (3, None, ""), (4, "a", "a"), (5, "a", None)]
    pairs = with_anchors(with_anchors(spark.createDataFrame(rows, "doc_id long, a string, b string"), "a", "x"), "b", "y")
    pairs = pairs.select("doc_id", fingerprint("x").alias("f"), fingerprint("y").alias("g"))
    same, half, none, empty, short, gone = (r[0] for r in pairs.orderBy("doc_id").select(likeness("f", "g")).collect())
    assert (same, none, empty, short, gone) == (1, 0, 1, 1, 0) and 0.15 < half < 0.52


def test_small_differences_and_shared_passages_of_long_texts_show(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    long, other, passage = words(20_000), words(20_000), words(300)
    rows = [(0, " ".join(long), " ".join(long[:9000] + words(12) + long[9012:])), (1, " ".join(long + passage), " ".join(passage + other))]
    pairs = with_anchors(with_anchors(spark.createDataFrame(rows, "doc_id long, a string, b string"), "a", "x"), "b", "y")
    pairs = pairs.select("doc_id", "x", fingerprint("x").alias("f"), fingerprint("y").alias("g"))
    sentence, shared = pairs.orderBy("doc_id").select("x", "f", likeness("f", "g").alias("near")).collect()
    assert 0.99 < sentence.near < 1 and 0.004 < shared.near < 0.02
    steps = [int(sentence.f[i], 16) for i in range(8, len(sentence.f), 9)]
    assert [a.start for a in sentence.x] == [sum(steps[: i + 1]) for i in range(len(steps))]


def test_empty_table(spark):
    assert with_anchors(spark.createDataFrame([], "text string, anchors int")).withColumn("x", F.lit(1)).count() == 0
