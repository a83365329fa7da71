import random
import re

from pyspark.sql import functions as F

from logtally.llm.licences import NOTICES, PHRASES, Template, with_licences


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, p.label) for p in PHRASES for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split()]
    return len(words), sorted(found)


def test_phrases_are_found_at_all_places(spark):
    rng = random.Random(6)
    parts = ["under", "the", "MIT", "license", "Apache License, Version 2.0", "cc-by-nc", "CC BY-NC", "under the MIT License.", "é", "İ", "2", "_", "\n", "under_the_mit_license"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(0, 40)))) for i in range(300)] + [(300, None), (301, ""), (302, "cc by nc " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for r in with_licences(docs).collect():
        got = sorted((p.start, p.label) for p in r.places if p.template < len(PHRASES))
        assert (r.n_words, got) == by_hand(r.text), r.text


def test_notices_with_small_changes(spark):
    rows = [(i, f"Intro. {t.text.upper()}; more", t.label) for i, t in enumerate(NOTICES)]
    changed = NOTICES[0].text.replace("software", "program").replace("obtaining", "getting")
    rows += [(50, changed, "mit"), (51, NOTICES[0].text.replace("hereby", "gladly"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    for r, (_, _, label) in zip(sorted(with_licences(docs).collect()), rows):
        assert (label in {p.label for p in r.places}) if label else not r.places
        assert all(0 < p.score <= 1 for p in r.places)


def test_notices_with_missing_and_inserted_words(spark):
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    # a notice with changes made up for the test
    mit = NOTICES[0].text.replace("obtaining", "who is obtaining").replace("associated", "related").replace("documentation", "manual")
    docs = spark.createDataFrame([(1, f"(c) A. {isc}, provided that"), (2, mit), (3, "with or without fee is all that it says here")], "doc_id long, text string")
    one, two, three = ([(p.label, p.start) for p in r.places] for r in sorted(with_licences(docs).collect()))
    assert (one, two, three) == ([("isc", 2)], [("mit", 0)], [])


def test_template_without_phrase_is_found_whichever_words_change(spark):
    own = "one two three four five six seven eight nine ten".split()
    rows = [(i, " ".join(["x", *("other" if (j - i) % 10 < 3 else word for j, word in enumerate(own)), "y"])) for i in range(10)]
    found = with_licences(spark.createDataFrame(rows, "doc_id long, text string"), [Template("t", " ".join(own))])
    assert all(max(p.score for p in r.places) == 0.7 for r in found.collect())


def test_empty_table(spark):
    assert with_licences(spark.createDataFrame([], "doc_id long, text string")).withColumn("x", F.lit(1)).count() == 0
