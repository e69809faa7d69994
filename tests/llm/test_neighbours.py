import numpy as np
from pyspark.sql import functions as F

from curbside.llm import neighbours


def test_many_leaves_give_nearly_all_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 40)
    monkeypatch.setattr(neighbours, "FIRST_LEAVES", 3)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    r = np.random.default_rng(12)
    vectors = r.normal(size=(40, 16))[r.integers(40, size=4000)] + r.normal(size=(4000, 16)) / 2
    # One vector is repeated so often that its leaf is searched in several tiles.
    vectors[3000:3300] = vectors[5] + r.normal(size=(300, 16)) / 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(table, F.col("vec_id") % 20 == 0).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 4000, 20):
        scores = units @ units[query]
        scores[query] = -2
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and own.score.is_monotonic_decreasing
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len(set(own.vec_id) & set(np.argsort(-scores)[:5]))
    assert 900 <= hits < 1000
