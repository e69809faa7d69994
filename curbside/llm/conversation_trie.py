"""Build the trie of shared conversation beginnings, with totals for every node.

A conversation is a path of turn hashes. Paths are cut into sorted shards at
splitters taken from a sample. The nodes on the splitters' own paths are the
skeleton: only they can have members in more than one shard. Every other node
is finished inside its shard, in one walk over the sorted paths. For skeleton
nodes, shards send partial totals, which are summed and then carried up the
small skeleton.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import tables

SHARD_CONVERSATIONS = 5_000
SHARDS = 2_000
# Splitters come from a sample of this size, and only from paths of at most so many turns.
SAMPLE_CONVERSATIONS = 20_000
SPLITTER_TURNS = 250
HASH_BYTES = 16
# Ids of conversations that end at a skeleton node are passed on in texts of so many.
ENDS_TOGETHER = 10_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, ends_sha256 string"
)
# What a shard sends: finished nodes, partial totals of skeleton nodes, and ids that end there.
FINISHED, PARTIAL, ENDS = 0, 1, 2
SENT = f"kind int, {NODE}, skeleton_node long, ends string"
SENT_COLUMNS = [column.split()[0] for column in SENT.split(", ")]
NO_ENDS = hashlib.sha256().hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    low, high = 0, min(len(a), len(b)) // HASH_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * HASH_BYTES : middle * HASH_BYTES] == b[low * HASH_BYTES : middle * HASH_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The trie of splitter paths. Node 0 is the root; ``nodes[k][d]`` is splitter k's node at depth d."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.splitters = [(path, conv_id) for path, conv_id, _ in splitters]
        self.parents, self.depths, self.lengths = [-1], [0], [0]
        self.nodes: list[list[int]] = []
        before, known = b"", [0]
        for path, _, lengths in splitters:
            known = known[: shared_turns(before, path) + 1]
            for depth in range(len(known), len(path) // HASH_BYTES + 1):
                self.parents.append(known[-1])
                self.depths.append(depth)
                self.lengths.append(lengths[depth - 1])
                known.append(len(self.parents) - 1)
            self.nodes.append(known)
            before = path

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def deepest(self, shard: int, path: bytes) -> tuple[int, int]:
        """Depth and number of the last skeleton node on a path of this shard.

        In sorted order, no splitter shares more with the path than the two beside its shard.
        """
        depth, node = 0, 0
        for k in (shard - 1, shard):
            if 0 <= k < len(self.splitters) and (shared := shared_turns(self.splitters[k][0], path)) > depth:
                depth, node = shared, self.nodes[k][shared]
        return depth, node


@dataclass
class Totals:
    """Totals of a node, summed while its members pass; ``waiting`` holds its children's finished rows."""

    depth: int = 0
    length: int = 0
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: hashlib._hashlib.HASH | None = None
    waiting: list[tuple] = field(default_factory=list)

    def add_member(self, conv_id: int, members: int = 1) -> None:
        self.n_convs += members
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)

    def end(self, conv_id: int) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
        else:
            self.ends.update(f",{conv_id}".encode())

    def add_child(self, child: Totals) -> None:
        self.add_member(child.conv_id, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def finish(self) -> None:
        self.n_leaves = self.n_leaves if self.n_children else 1
        self.saved += (self.n_convs - 1) * self.length


class ShardWalk:
    """One walk over a shard's paths in sorted order; ``sent`` gathers rows of ``SENT``."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self.skeleton, self.shard = skeleton, shard
        self.path, self.node, self.open = b"", 0, []
        self.partial: dict[int, Totals] = {}
        self.ended: list[int] = []
        self.sent: list[tuple] = []

    def _close(self, depth: int) -> None:
        """Finish the open nodes below a depth."""
        while self.open and self.open[-1].depth > depth:
            done = self.open.pop()
            done.finish()
            row = (done.n_convs, done.n_children, done.n_leaves, done.saved, done.ends.hexdigest() if done.ends else NO_ENDS)
            self.sent += [(FINISHED, *child[:2], done.conv_id, *child[2:], None, None) for child in done.waiting]
            if self.open:
                self.open[-1].add_child(done)
                self.open[-1].waiting.append((done.conv_id, done.depth, *row))
            else:
                self.partial[self.node].add_child(done)
                self.sent.append((FINISHED, done.conv_id, done.depth, None, *row, self.node, None))

    def _send_ends(self) -> None:
        if self.ended:
            row = (ENDS, self.ended[0], *[None] * 7, self.node, ",".join(map(str, self.ended)))
            self.sent.append(row)
            self.ended = []

    def add(self, path: bytes, conv_id: int, lengths) -> None:
        if not self.partial or path != self.path:
            depth, node = self.skeleton.deepest(self.shard, path)
            if node == self.node:
                self._close(shared_turns(self.path, path))
            else:
                self._leave_node()
            self.path, self.node = path, node
            self.partial.setdefault(node, Totals())
            start = self.open[-1].depth if self.open else depth
            self.open += [Totals(d + 1, int(lengths[d])) for d in range(start, len(path) // HASH_BYTES)]
        if self.open:
            self.open[-1].add_member(conv_id)
            self.open[-1].end(conv_id)
        else:
            self.partial[self.node].add_member(conv_id)
            self.ended.append(conv_id)
            if len(self.ended) == ENDS_TOGETHER:
                self._send_ends()

    def _leave_node(self) -> None:
        self._close(0)
        self._send_ends()

    def end(self) -> None:
        self._leave_node()
        self.sent += [
            (PARTIAL, t.conv_id, None, None, t.n_convs, t.n_children, t.n_leaves, t.saved, None, node, None)
            for node, t in self.partial.items()
        ]

    def take(self) -> pd.DataFrame:
        sent, self.sent = self.sent, []
        # Plain objects keep missing numbers apart from 0 and whole numbers whole.
        return pd.DataFrame(sent, columns=SENT_COLUMNS, dtype=object)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (16 bytes a turn) and ``lengths`` (code points of each text) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps apart turns that only share the joined text.
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * HASH_BYTES)
    turn = F.struct("turn", digest.alias("hash"), F.length(text).alias("length"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).alias("t")))
    return (
        rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.length").alias("lengths"))
    )


def _skeleton_rows(skeleton: Skeleton, totals: pd.DataFrame) -> list[tuple]:
    """Carry the summed totals up the skeleton; a node's number is always above its parent's."""
    nodes = [Totals(depth, length) for depth, length in zip(skeleton.depths, skeleton.lengths)]
    for t in totals.itertuples():
        node = nodes[t.skeleton_node]
        node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved = (
            int(t.conv_id), int(t.n_convs), int(t.n_children), int(t.n_leaves), int(t.saved_tokens)
        )
    for node, parent in reversed(list(zip(nodes, skeleton.parents))):
        node.finish()
        if parent >= 0:
            nodes[parent].add_child(node)
    return [
        (k, n.conv_id, n.depth, nodes[p].conv_id if p >= 0 else None, n.n_convs, n.n_children, n.n_leaves, n.saved)
        for k, (n, p) in enumerate(zip(nodes, skeleton.parents))
    ]


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per skeleton node from its ids, which come in order and are not held together."""
    node, digest = None, None
    for batch in batches:
        for own, ends in batch[["skeleton_node", "ends"]].itertuples(index=False):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield pd.DataFrame({"skeleton_node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = own, hashlib.sha256()
            digest.update(ends.encode())
    if node is not None:
        yield pd.DataFrame({"skeleton_node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row (``NODE``) for each different beginning of conversations, from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may list further ids in ``conv_id``, for conversations without turns. Other
    columns are ignored. A node is known by its depth and its smallest member.

    - ``n_convs`` counts the conversations that begin so, ``n_leaves`` the nodes
      without children at or below the node.
    - ``saved_tokens`` is what storing each beginning once saves, in code points:
      each node's text, for all its members but one, summed at and below the node.
    - ``ends_sha256`` is the digest of the ids that end at the node, ascending,
      joined by commas.
    - Turns go by number, null first; those of one number go by content. Repeated
      turns all count. Null roles and texts are empty.
    - Turns without a conversation id take no part. Without conversations there
      are no nodes.
    """
    spark = turns.sparkSession
    paths = tables.kept(conversation_paths(turns, conversations), "conversation-paths")
    count = paths.count()
    shards = min(SHARDS, -(-count // SHARD_CONVERSATIONS))
    if not shards:
        return spark.createDataFrame([], NODE)
    sample = (
        paths.where(F.octet_length("path") <= SPLITTER_TURNS * HASH_BYTES)
        .orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLE_CONVERSATIONS).toPandas()
    )
    ordered = sorted((bytes(path), conv_id, list(lengths)) for conv_id, path, lengths in sample.itertuples(index=False))
    places = sorted({len(ordered) * k // shards for k in range(1, shards)}) if ordered else []
    skeleton = Skeleton([ordered[place] for place in places])
    shared = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([shared.value.shard(bytes(p), c) for p, c in zip(path, conv_id)], dtype="int32")

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walk = None
        for batch in batches:
            for own, path, conv_id, lengths in batch.itertuples(index=False):
                if walk is None or own != walk.shard:
                    if walk is not None:
                        walk.end()
                        yield walk.take()
                    walk = ShardWalk(shared.value, own)
                walk.add(bytes(path), conv_id, lengths)
            yield walk.take()
        if walk is not None:
            walk.end()
            yield walk.take()

    sharded = paths.select(shard("path", "conv_id").alias("shard"), "path", "conv_id", "lengths")
    sent = tables.kept(
        sharded.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id").mapInPandas(walked, SENT),
        "trie-shards",
    )
    # One row per skeleton node, whose number the splitters bound.
    totals = sent.where(F.col("kind") == PARTIAL).groupBy("skeleton_node").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ).toPandas()
    upper = spark.createDataFrame(
        _skeleton_rows(skeleton, totals),
        "skeleton_node long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
        " n_leaves long, saved_tokens long",
    )
    ends = (
        sent.where(F.col("kind") == ENDS).select("skeleton_node", "conv_id", "ends")
        .repartition("skeleton_node").sortWithinPartitions("skeleton_node", "conv_id")
        .mapInPandas(_joined_digests, "skeleton_node long, ends_sha256 string")
    )
    columns = [column.split()[0] for column in NODE.split(", ")]
    parents = F.broadcast(upper.select("skeleton_node", F.col("conv_id").alias("skeleton_conv_id")))
    lower = sent.where(F.col("kind") == FINISHED).join(parents, "skeleton_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "skeleton_conv_id")
    )
    upper = upper.join(ends, "skeleton_node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    return lower.select(*columns).unionByName(upper.select(*columns))
