"""Mine hard negatives for contrastive training through an inverted multi-index.

Every vector is cut into halves, and each half is filed under the nearest word
of its own codebook; a pair of words is a cell. No vector of a cell can score
more with an anchor than the sum of two half-score bounds: the word's inner
product with the anchor's half, plus the length of that half times the word's
radius. A heap visits cells by that sum and stops once no cell left can change
a result, so results are exact.

Anchors meet the table in blocks of bounded size. Each block is an index of its
own over shared codebooks, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm import tables

POSITIVES = 5
NEGATIVES = 10
# A negative's score is at least 30% and at most 90% of the positive's.
WINDOW = (30, 90)
# The codebooks are fitted on at most so many vectors; all vectors are then filed.
SAMPLE_VECTORS = 20_000
WORDS = 16
BLOCK_ROWS = 20_000
TILE_ANCHORS = 250
# Cells are scored together until they hold so many vectors.
SCORED_TOGETHER = 1500
# Share of the greatest possible score by which rounding may lower a bound.
ROUNDING = 1e-9


def _nearest_word(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * halves @ words.T, axis=1)


def fit_codebook(halves: np.ndarray, count: int = WORDS) -> np.ndarray:
    """At most ``count`` k-means centres of a sample of half vectors."""
    different = np.unique(halves, axis=0)
    words = different[np.random.default_rng(3).permutation(len(different))[:count]]
    for _ in range(10):
        own = _nearest_word(halves, words)
        sums = np.zeros_like(words)
        np.add.at(sums, own, halves)
        held = np.bincount(own, minlength=len(words))[:, None]
        words = np.where(held > 0, sums / np.maximum(held, 1), words)
    return words


class Cells:
    """The inverted multi-index of one block of vectors."""

    def __init__(self, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.cut, self.codebooks = codebooks[0].shape[1], codebooks
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        own = [_nearest_word(half, words) for half, words in zip(halves, codebooks)]
        self.radii = []
        for half, words, word in zip(halves, codebooks, own):
            radius = np.full(len(words), -np.inf)
            np.maximum.at(radius, word, np.linalg.norm(half - words[word], axis=1))
            self.radii.append(radius)
        cell = own[0] * len(codebooks[1]) + own[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.longest = np.linalg.norm(vectors, axis=1).max()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows by cell, with a bound that neither they nor any later rows exceed; bounds fall."""
        slack = ROUNDING * self.longest * np.linalg.norm(anchor)
        sides = []
        for half, words, radius in zip((anchor[: self.cut], anchor[self.cut :]), self.codebooks, self.radii):
            used = np.flatnonzero(radius >= 0)
            bounds = words[used] @ half + np.linalg.norm(half) * radius[used]
            best_first = np.argsort(-bounds)
            sides.append((bounds[best_first].tolist(), used[best_first].tolist()))
        (left, left_words), (right, right_words) = sides
        # Each pair enters the heap once: from the pair before it, or as the first pair of its left word.
        queue = [(-left[0] - right[0], 0, 0)]
        while queue:
            bound, i, j = heappop(queue)
            if j + 1 < len(right):
                heappush(queue, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(queue, (-left[i + 1] - right[0], i + 1, 0))
            cell = left_words[i] * len(self.codebooks[1]) + right_words[j]
            if (start := self.starts[cell]) < (end := self.starts[cell + 1]):
                yield slack - bound, self.order[start:end]


def best_in_windows(
    cells: Cells, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
    fits: list[Callable[[np.ndarray], np.ndarray]], floors: list[float], count: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window the ``count`` best allowed rows in it, as ids and scores; equal scores go by id.

    ``fits`` tells which scores lie in a window, and none below its floor does.
    """
    found = [(np.empty(0, ids.dtype), np.empty(0)) for _ in fits]
    waiting, held = [], 0

    def score() -> None:
        rows = np.concatenate(waiting)
        rows = rows[allowed[rows]]
        scores = vectors[rows] @ anchor
        for w, inside in enumerate(fits):
            new = inside(scores)
            if new.any():
                all_ids = np.concatenate([found[w][0], ids[rows[new]]])
                all_scores = np.concatenate([found[w][1], scores[new]])
                best = np.lexsort((all_ids, -all_scores))[:count]
                found[w] = all_ids[best], all_scores[best]

    for bound, rows in cells.visit(anchor):
        if held >= SCORED_TOGETHER:
            score()
            waiting, held = [], 0
        # A window is certified when no row left can enter it, or only behind those found.
        if all(bound < floor or (len(s) == count and bound < s[-1]) for floor, (_, s) in zip(floors, found)):
            break
        waiting.append(rows)
        held += len(rows)
    if waiting:
        score()
    return found


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _search(rows: DataFrame, anchors: DataFrame, codebooks, blocks: int, tiles: int, found_in, schema: str) -> DataFrame:
    """Apply ``found_in(cells, vectors, rows, anchor)`` to every anchor in every block of rows."""

    def searched(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            vectors = _stack(block["vector"])
            cells = Cells(vectors, codebooks.value)
            for anchor in asked.itertuples():
                found += found_in(cells, vectors, block, anchor)
        return pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

    def each(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def dealt(key: str, count: int, name: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias(name)

    held = rows.select("*", dealt("vec_id", blocks, "block"), each(tiles, "tile"))
    asking = anchors.select("*", dealt("anchor_id", tiles, "tile"), each(blocks, "block"))
    return held.groupBy("block", "tile").cogroup(asking.groupBy("block", "tile")).applyInPandas(searched, schema)


def mine(
    vectors: DataFrame, asked: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives of each row where ``asked`` holds, for each of its nearest rows of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    - A score is the inner product; higher ones come first, equal ones go by
      the smaller ``vec_id``. Whole-number components give exact scores.
    - Negatives have another label and a score between ``window[0]`` and
      ``window[1]`` percent of the positive's. A positive without any is left out.
    - With fewer rows than asked for, all are returned.
    - Rows without id, label or vector, or with a null or non-finite component,
      take no part, nor do vectors whose length is not the most common one.
    - Of rows with one id, that of the smallest label, then vector, counts.
    - An empty table gives no rows.
    """
    spark = vectors.sparkSession
    result = (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    )
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", vector.alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))).alias("r"))
        .select("vec_id", "r.*")
    )
    rows = tables.kept(rows, "labelled-vectors")
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("asked").alias("asked")
    ).orderBy(F.desc("n"), "length").first()
    if lengths is None or not lengths["asked"]:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["length"])
    blocks, tiles = -(-lengths["n"] // BLOCK_ROWS), -(-lengths["asked"] // TILE_ANCHORS)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toPandas()
    sample, cut = _stack(sample["vector"]), lengths["length"] // 2
    codebooks = spark.sparkContext.broadcast((fit_codebook(sample[:, :cut]), fit_codebook(sample[:, cut:])))
    rows = rows.select("vec_id", "label", "vector", "asked")
    anchors = rows.where("asked").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    rows = rows.drop("asked")

    def near(cells: Cells, vectors: np.ndarray, block: pd.DataFrame, anchor) -> list[tuple]:
        ids = block["vec_id"].to_numpy()
        allowed = (block["label"].to_numpy() == anchor.label) & (ids != anchor.anchor_id)
        everywhere = [lambda scores: np.full(len(scores), True)]
        [(near_ids, scores)] = best_in_windows(
            cells, vectors, ids, allowed, anchor.vector, everywhere, [-np.inf], positives
        )
        return [(anchor.anchor_id, i, s) for i, s in zip(near_ids, scores)]

    def hard(cells: Cells, vectors: np.ndarray, block: pd.DataFrame, anchor) -> list[tuple]:
        least, most = window
        fits, floors = [], []
        for p in anchor.positives:
            score = p["positive_score"]
            fits.append(lambda s, score=score: (least * score <= 100 * s) & (100 * s <= most * score))
            # Above the ceiling of a window that is empty, nothing need be looked at.
            floors.append(least * score / 100 if least * score <= most * score else np.inf)
        allowed = block["label"].to_numpy() != anchor.label
        found = best_in_windows(
            cells, vectors, block["vec_id"].to_numpy(), allowed, anchor.vector, fits, floors, negatives
        )
        return [
            (anchor.anchor_id, p["positive_id"], i, p["positive_score"], s)
            for p, (ids, scores) in zip(anchor.positives, found)
            for i, s in zip(ids, scores)
        ]

    found = _search(
        rows, anchors, codebooks, blocks, tiles, near, "anchor_id long, positive_id long, positive_score double"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    anchors = tables.kept(anchors.join(chosen, "anchor_id"), "anchors")
    found = _search(
        rows, anchors, codebooks, blocks, tiles, hard,
        "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.select(
        "anchor_id", "positive_id", F.row_number().over(best).alias("rank"), "negative_id", "positive_score",
        "negative_score",
    ).where(F.col("rank") <= negatives)
