import os

import numpy as np
from pyspark.sql import functions as F

from logtally.llm.quality import fit, learned, with_scores


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = labels.withColumn("label", F.col("quality"))
    model = learned(docs, labels.where(~held))
    rows = with_scores(docs.join(labels.where(held), "doc_id"), model).select("label", "score").toPandas()
    assert len(rows) > 500
    right = (rows.score >= 0.3) == (rows.label == 1)
    assert right[rows.label == 1].mean() > 0.98 and right[rows.label == 0].mean() > 0.85


def test_learns_a_rule_of_two_statistics():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x " * 90_000, None), (None, "?", "c"), (None, "?", "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    none = learned(docs, labels)
    assert {r.score for r in with_scores(docs, none).collect()} == {0.5}
    model = learned(docs, spark.createDataFrame([(1, 0), (3, 1), (3, 1)], "doc_id long, label int"))
    rows = with_scores(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert with_scores(docs.limit(0), model).count() == 0
