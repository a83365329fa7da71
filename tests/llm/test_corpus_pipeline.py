import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for the test: prose, junk, copies and a passage that two documents share."""
    rng, path = random.Random(11), tmp_path_factory.mktemp("corpus")
    word = lambda: "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(2, 9)))
    words = [word() for _ in range(4000)]
    prose = lambda n: " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n)).capitalize()
    good = [prose(rng.randrange(60, 300)) for _ in range(300)]
    junk = [" ".join(rng.choice(["$$$", "!!!", "CLICK", "###", "WIN", "0"]) for _ in range(rng.randrange(40, 200))) for _ in range(120)]
    shared = prose(70)
    texts = [*good, *junk, good[0], good[1].replace(" ", " new ", 1), f"{prose(90)} {shared}", f"{prose(90)} {shared}", None, ""]
    rows = [(i, t, "en", f"s{i % 3}" if i % 50 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(420) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), {i: t for i, t in enumerate(texts)}


def test_stages_act_on_what_their_predecessors_kept(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, path)
    assert kept.columns == docs.columns
    kept = kept.checkpoint()
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(300)) <= ids and not ids & set(range(300, 420))
    one = corpus_pipeline.keep_one_of_near_copies(spark, kept, path).checkpoint()
    assert ids - {r.doc_id for r in one.collect()} == {420, 421, 425}  # a null text equals an empty one
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, one, path).collect()}
    assert cut[422].text == texts[422] and cut[423].text == " ".join(texts[423].split()[:90]) and cut[423].n_chars == len(cut[423].text)
    assert all(cut[i].text == texts[i] for i in range(300))
    mix = corpus_pipeline.mix_sources(spark, one, path)
    assert mix.columns == docs.columns and all(r.text == texts[r.doc_id] for r in mix.collect())


def test_whole_run(spark, folder):
    path, texts = folder
    pieces = corpus_pipeline.run(spark, path)
    rows = pieces.where(~F.col("doc_id").between(300, 419)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert pieces.where(F.col("doc_id").between(300, 421)).count() == 0 and len(rows) > 200
    longest = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert longest <= 2048
