"""Approximate nearest neighbours by cosine, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed in a leaf. A
query walks the tree best bin first: a queue holds the branches not yet taken,
nearest centre on top. How many leaves a query visits is widened until queries
held out from the sample find the wished share of their true neighbours. Leaves
are searched in tiles of bounded size, so a crowded leaf is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import tables

NEAREST = 5
RECALL = 0.97
SAMPLE_VECTORS = 20_000
BRANCHES = 12
LEAF_VECTORS = 150
TRIED_QUERIES = 300
TILE_ROWS = 4000
# Queries of a tile that are compared at once, and how far rounding may move a cosine.
TILE_QUERIES = 128
ROUNDING = 1e-12
# A query's nearest leaves are searched first; the others return only what beats the last place there.
FIRST_LEAVES = 8
# One row in so many is a query of the registered search.
ASKED = 50


@dataclass
class Tree:
    """Cluster centres by node; ``children[node]`` is empty for a leaf."""

    centres: np.ndarray
    children: list[list[int]]
    visits: int = 1

    def file(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: the nearest child, level by level."""
        at = np.zeros(len(units), np.int64)
        todo = [0]
        while todo:
            node = todo.pop()
            if below := self.children[node]:
                here = np.flatnonzero(at == node)
                at[here] = np.array(below)[np.argmax(units[here] @ self.centres[below].T, axis=1)]
                todo += below
        return at

    def visit(self, unit: np.ndarray, sizes: dict[int, int], visits: int, least: int) -> list[int]:
        """Leaves in best-bin-first order: ``visits`` of them, or more until they hold ``least`` vectors."""
        near = self.centres @ unit
        queue, leaves, held = [(0.0, 0)], [], 0
        while queue and (len(leaves) < visits or held < least):
            _, node = heappop(queue)
            if below := self.children[node]:
                for child in below:
                    heappush(queue, (-near[child], child))
            elif sizes.get(node, 0):
                leaves.append(node)
                held += sizes[node]
        return leaves


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _clusters(units: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Cluster number of each vector after a few rounds of spherical k-means."""
    centres = units[random.choice(len(units), count, replace=False)]
    for _ in range(10):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return own


def fit_tree(units: np.ndarray, nearest: int = NEAREST, recall: float = RECALL) -> Tree:
    """Cluster a sample of unit vectors and calibrate how many leaves to visit."""
    random = np.random.default_rng(7)
    centres, children, todo = [units.mean(axis=0)], [[]], [(0, np.arange(len(units)))]
    while todo:
        node, members = todo.pop()
        if len(members) <= LEAF_VECTORS:
            continue
        own = _clusters(units[members], BRANCHES, random)
        parts = [members[own == k] for k in range(BRANCHES) if (own == k).any()]
        if len(parts) > 1:
            for part in parts:
                mean = units[part].mean(axis=0)
                children[node].append(len(centres))
                todo.append((len(centres), part))
                centres.append(mean / max(np.linalg.norm(mean), 1e-12))
                children.append([])
    tree = Tree(np.array(centres), children)
    leaf = tree.file(units)
    sizes = dict(zip(*(x.tolist() for x in np.unique(leaf, return_counts=True))))
    tried = random.choice(len(units), min(TRIED_QUERIES, len(units)), replace=False)
    needed = []
    for q in tried:
        near = units @ units[q]
        near[q] = -2
        order = {node: k for k, node in enumerate(tree.visit(units[q], sizes, len(sizes), 0))}
        needed += [order[leaf[i]] + 1 for i in np.argsort(-near)[: min(nearest, len(units) - 1)]]
    if needed:
        tree.visits = int(np.quantile(needed, recall, method="higher"))
    return tree


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _search_tiles(nearest: int):
    def searched(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if rows.empty or asked.empty:
            return pd.DataFrame(columns=columns)
        vectors, queries = _stack(rows["embedding"]), _stack(asked["embedding"])
        norms, asked_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
        ids, query_ids = rows["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        floors = asked["floor"].to_numpy() - ROUNDING
        units, last = (vectors / norms[:, None]).T, len(ids) - min(nearest, len(ids))
        found = []
        for at in range(0, len(queries), TILE_QUERIES):
            own = slice(at, at + TILE_QUERIES)
            near = (queries[own] / asked_norms[own, None]) @ units
            near[query_ids[own, None] == ids[None, :]] = -2
            # All that tie with the last place are scored again: ids decide among them.
            least = np.partition(near, last, axis=1)[:, last] - ROUNDING
            q, v = np.nonzero(near >= np.maximum(least, np.maximum(floors[own], -1.5))[:, None])
            q += at
            # Row by row, equal vectors get equal scores wherever they lie.
            exact = (queries[q] * vectors[v]).sum(axis=1) / (asked_norms[q] * norms[v])
            found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": exact}))
        best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("query_id").head(nearest)

    return searched


def search(vectors: DataFrame, asked: Column, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` other vectors of each row where ``asked`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.

    - Scores are cosines in double precision; equal ones go by the smaller ``vec_id``.
    - Rows without an id or a usable vector take no part, nor do those whose
      length is not the most common one.
    - With fewer other vectors than asked for, all are returned.
    - Of equal vectors only the first few ids can be among the nearest, so no
      more of them are searched; each of them may still ask.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", F.coalesce(asked, F.lit(False)).alias("asked")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == lengths["length"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.select("vec_id", "embedding", F.row_number().over(copies).alias("copy")).where(
        F.col("copy") <= nearest + 1
    ).drop("copy")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    shared = spark.sparkContext.broadcast(fit_tree(_unit(_stack(sample["embedding"])), nearest, recall))

    @F.pandas_udf("long")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.file(_unit(_stack(batch))) if len(batch) else [], dtype="int64")

    filed = tables.kept(first.select("vec_id", "embedding", leaf("embedding").alias("leaf")), "leaves")
    # One count per leaf of a tree whose size the sample bounds.
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    visits = shared.value.visits

    @F.pandas_udf("array<long>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            units = _unit(_stack(batch)) if len(batch) else []
            yield pd.Series([shared.value.visit(u, sizes, visits, nearest + 1) for u in units], dtype="object")

    asking = tables.kept(rows.where("asked").select(
        F.col("vec_id").alias("query_id"), "embedding", F.posexplode(leaves("embedding")).alias("visit", "leaf")
    ), "visits")
    if asking.isEmpty():
        return spark.createDataFrame([], empty)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def nearest_of(found: DataFrame) -> DataFrame:
        return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(
            F.col("rank") <= nearest
        )

    first = asking.where(F.col("visit") < FIRST_LEAVES).withColumn("floor", F.lit(-2.0))
    first = tables.kept(nearest_of(_search_leaves(filed, sizes, first, nearest)), "nearest-so-far")
    floors = first.where(F.col("rank") == nearest).select("query_id", F.col("score").alias("floor"))
    others = asking.where(F.col("visit") >= FIRST_LEAVES).join(floors, "query_id", "left").fillna(-2.0, ["floor"])
    return nearest_of(first.drop("rank").unionByName(_search_leaves(filed, sizes, others, nearest)))


def _search_leaves(filed: DataFrame, sizes: dict[int, int], asking: DataFrame, nearest: int) -> DataFrame:
    """For each row of ``asking``, the nearest vectors of its leaf that score at least its ``floor``."""
    asking = asking.select("query_id", "embedding", "floor", "leaf")
    # One count per leaf again.
    queries = {r["leaf"]: r["count"] for r in asking.groupBy("leaf").count().collect()}

    def tiles(counts: dict[int, int]) -> Column:
        """How many tiles a leaf's rows need."""
        many = {node: -(-n // TILE_ROWS) for node, n in counts.items() if n > TILE_ROWS}
        if not many:
            return F.lit(1)
        listed = F.create_map(*[F.lit(x) for pair in many.items() for x in pair])
        return F.coalesce(F.try_element_at(listed, F.col("leaf").cast("int")), F.lit(1))

    def tiled(table: DataFrame, key: str, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        """Deal rows over their leaf's tiles, with a copy for every tile of the other side."""
        mine = F.pmod(F.xxhash64(key), own).cast("int").alias(names[0])
        return table.select("*", mine, F.explode(F.sequence(F.lit(0), other - 1)).alias(names[1]))

    held = tiled(filed, "vec_id", tiles(sizes), tiles(queries), ("tile", "query_tile"))
    wanted = tiled(asking, "query_id", tiles(queries), tiles(sizes), ("query_tile", "tile"))
    key = ["leaf", "tile", "query_tile"]
    return held.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInPandas(
        _search_tiles(nearest), "query_id long, vec_id long, score double"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return search(tables.read(spark, tables_dir, "embeddings"), F.col("vec_id") % ASKED == 0)
