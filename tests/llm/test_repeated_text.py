import random

from pyspark.sql import functions as F

from logtally.llm.repeated_text import without_repeats


def brute_force(rows, window):
    """Kept text per row by listing every window of every document in order."""
    seen, kept = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = [x.decode() for x in (text or "").encode().split()]
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i : i + window]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        kept[doc_id] = (len(words), len(gone), " ".join(x for i, x in enumerate(words) if i not in gone))
    return kept


def odd_rows():
    rng = random.Random(5)
    vocabulary = ["the", "on", "día", "漢字", "x y", "a.", "b\x00c", *map(str, range(300))]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \t\r\n"), (3, "one"), (4, "spam " * 90), (5, "a b c d " * 40)]
    for i in range(6, 60):
        own = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 200))]
        cut = rng.randrange(0, 60)
        at = rng.randrange(0, len(own))
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(own[:at] + passage[cut : cut + rng.randrange(0, 50)] + own[at:])))
    rows += [(60 + i, rows[20 + i % 3][1]) for i in range(12)]
    rows.append((90, " ".join(rng.choice(vocabulary) for _ in range(60_000))))
    return rows


def test_equals_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window, gram in ((20, 8), (5, 5), (3, 1)):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeats(docs, window, gram).collect()}
        assert got == brute_force(rows, window)


def test_clashing_columns_null_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text, 7, "x"), (1, text, 8, None), (1, text, 8, None), (1, "other", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell long, n_words string")
    got = sorted((r.doc_id or 0, r.cell or 0, r.n_words, r.n_removed) for r in without_repeats(docs).collect())
    assert got == [(0, 7, 30, 0), (1, 0, 1, 0), (1, 8, 30, 30), (1, 8, 30, 30)]
    assert without_repeats(docs).columns == ["doc_id", "text", "cell", "n_words", "n_removed", "kept_text"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("more", F.lit(1))
    assert without_repeats(docs).count() == 0
