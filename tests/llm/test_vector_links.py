import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from logtally.llm.vector_links import _apart, linked_vectors
from logtally.operators.components import components


def brute_force(ids, x, least):
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    root = ids.copy()
    while True:
        new = np.minimum(root, np.where(linked, root, root.max() + 1).min(axis=1))
        if (new == root).all():
            return linked.sum(axis=1), root
        root = new


def unit(rows):
    x = np.array(rows, dtype=float)
    return x / np.linalg.norm(x, axis=1)[:, None]


def test_recall_and_precision_on_a_table(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    got = linked_vectors(vectors).toPandas().sort_values("vec_id")
    links, root = brute_force(got.vec_id.to_numpy(), unit(got.embedding.tolist()), 0.95)
    assert (got.n_links <= links).all() and got.n_links.sum() >= 0.98 * links.sum()
    assert (got.component_id.to_numpy() == root).mean() > 0.98


def test_large_group_of_near_copies_is_whole(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(16)
    rows = [centre + 0.02 * rng.standard_normal(16) for _ in range(1500)] + [centre] * 700 + list(rng.standard_normal((500, 16)))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>").repartition(6)
    got = linked_vectors(vectors).toPandas().sort_values("vec_id")
    links, root = brute_force(got.vec_id.to_numpy(), unit(rows), 0.95)
    assert (got.n_links.to_numpy() == links).all() and (got.component_id.to_numpy() == root).all()
    assert got.kept.sum() == len(set(root))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.0], None), (2, [2.0, 0.0], None), (3, None, "b"), (4, [0.0, 0.0], "c"), (5, [nan, 1.0], "d"), (6, [inf, 1.0], "e"),
            (7, [None, 1.0], "f"), (8, [1.0], "g"), (None, [1.0, 0.0], "h"), (9, [], "i"), (10, [1e-200, 0.0], "j")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in linked_vectors(vectors).collect())
    assert got == [(0, 0, None), (1, 3, 1), (2, 3, 1), (2, 3, 1), *[(i, 0, i) for i in range(3, 10)], (10, 3, 1)]
    assert linked_vectors(vectors.limit(0)).count() == 0
    assert linked_vectors(vectors.where("vec_id = 4")).first().n_links == 0


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(0, 200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)] + [(7, 7)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == 201 + 300 + 50 and all(r.component == (0 if r.item < 999 else r.item // 1000 * 1000) for r in got)
    assert components(spark.createDataFrame([], "a long, b long")).withColumn("x", F.lit(1)).count() == 0


def test_distances_of_code_words_stay_small():
    words = np.random.default_rng(0).standard_normal((2500, 32))
    tracemalloc.start()
    apart = _apart(words)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert np.allclose(apart[7], np.linalg.norm(words - words[7], axis=1), atol=1e-6)
