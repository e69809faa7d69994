import collections
import hashlib
import random

import pytest

from curbside.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """The trie by listing every beginning of every conversation."""
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node],
            saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return collections.Counter(rows)


def found_trie(spark, conversations):
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    return collections.Counter(tuple(r) for r in found.collect())


@pytest.mark.parametrize("in_shard", [7, 60, 100_000])
def test_equals_a_plain_trie_however_it_is_cut(spark, monkeypatch, in_shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", in_shard)
    r = random.Random(in_shard)
    # Made-up chat turns from few words, so that many conversations begin alike and some have no turns.
    conversations = {
        i: tuple((r.choice(["user", "assistant"]), r.choice(["a", "bb", "é中"])) for _ in range(r.randrange(6)))
        for i in range(300)
    }
    # A third are copies of one conversation, and as many of its start.
    conversations |= {i: (("user", "same"), ("assistant", "words")) for i in range(300, 450)}
    conversations |= {i: (("user", "same"),) for i in range(450, 600)}
    assert found_trie(spark, conversations) == plain_trie(conversations)


def test_long_conversations_that_begin_alike(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", 3)
    # Made-up chat turns; some paths are too long to be splitters.
    steps = tuple(("user", str(k)) for k in range(400))
    conversations = {i: steps[: 40 * i] + (("user", f"end {i % 4}"),) for i in range(10)}
    assert found_trie(spark, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    # Made-up chat turns: nulls, repeats, an empty and a very long text, and columns named like inner ones.
    rows = [
        (1, None, None, None), (1, 0, "user", "x" * 50_000), (2, None, "", ""), (2, 0, "user", "x" * 50_000),
        (3, 5, "user", "twice"), (3, 5, "user", "twice"), (None, 0, "user", "no id"), (4, 2, "", "user"), (5, 2, "user", ""),
    ]
    turns = spark.createDataFrame([(*row, "other", 7) for row in rows], TURNS + ", path string, shard int")
    conversations = {
        1: (("", ""), ("user", "x" * 50_000)), 3: (("user", "twice"),) * 2, 4: (("", "user"),), 5: (("user", ""),)
    }
    conversations[2] = conversations[1]
    found = collections.Counter(tuple(r) for r in conversation_trie.prefix_trie(turns).collect())
    assert found == plain_trie(conversations)
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
