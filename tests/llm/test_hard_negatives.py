import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import hard_negatives


def plain_negatives(rows, asked):
    """Hard negatives from all scores of each anchor."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, found = np.array([r[2] for r in rows], float), []
    for anchor in np.flatnonzero([asked(i) for i in ids]):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        order = order[order != anchor]
        same = labels[order] == labels[anchor]
        for p in order[same][:5]:
            others = scores[order[~same]]
            fits = (30 * scores[p] <= 100 * others) & (100 * others <= 90 * scores[p])
            found += [
                (ids[anchor], ids[p], rank + 1, ids[n], scores[p], scores[n])
                for rank, n in enumerate(order[~same][fits][:10])
            ]
    return sorted(found)


@pytest.mark.parametrize("spread", [2, 40])
def test_equals_all_scores_over_several_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 700)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 15)
    r = np.random.default_rng(spread)
    centres = r.integers(-60, 60, (12, 7))
    rows = [
        (i, int(r.integers(4)), (centres[i % 12] + r.integers(-spread, spread, 7)).tolist()) for i in range(2000)
    ]
    # A third of all rows hold one vector, so most scores tie.
    rows += [(i, i % 4, centres[0].tolist()) for i in range(2000, 3000)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<int>")
    found = hard_negatives.mine(table, F.col("vec_id") % 60 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, lambda i: i % 60 == 0)


def test_cells_are_visited_by_falling_bounds_that_hold_and_left_when_certain():
    r = np.random.default_rng(5)
    vectors = np.repeat(r.normal(size=(8, 6)), 400, axis=0) * 10 + r.normal(size=(3200, 6)) / 10
    cells = hard_negatives.Cells(vectors, tuple(hard_negatives.fit_codebook(vectors[:, s]) for s in (slice(3), slice(3, 6))))
    anchor, least, seen = vectors[0], np.inf, []
    for bound, rows in cells.visit(anchor):
        assert bound <= least and (vectors[rows] @ anchor).max() <= bound
        least, seen = bound, seen + rows.tolist()
    assert sorted(seen) == list(range(3200))
    looked_at = []
    hard_negatives.best_in_windows(
        cells, vectors, np.arange(3200), np.full(3200, True), anchor,
        [lambda s: looked_at.append(len(s)) or s == s], [-np.inf], 5,
    )
    assert sum(looked_at) < 3200


def test_odd_rows(spark):
    rows = [
        (0, 1, [1.0, 2.0], "a"), (1, 1, [1.0, 2.0], "b"), (2, 2, [0.5, 1.0], "c"), (2, 2, [0.5, 1.0], "c"),
        (3, 2, [float("nan"), 1.0], "d"), (4, 2, None, "e"), (5, None, [0.5, 1.0], "f"), (6, 2, [None, 1.0], "g"),
        (7, 2, [1.0], "h"), (None, 2, [0.5, 1.0], "i"), (8, 2, [], "j"), (9, 3, [0.0, 0.0], "k"), (10, 3, [0.0, 0.0], "l"),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, block string")
    found = sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") >= 0).collect())
    # Scores of 0 fit the window of a positive that scores 0.
    assert found == [(0, 1, 1, 2, 5.0, 2.5), (1, 0, 1, 2, 5.0, 2.5)] + [
        (a, b, k + 1, n, 0.0, 0.0) for a, b in ((9, 10), (10, 9)) for k, n in enumerate((0, 1, 2))
    ]
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(None).cast("boolean")).count() == 0
