import collections
import itertools
import math
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm import (
    byte_bpe,
    chat_format,
    components,
    cutting_stock,
    fingerprints,
    line_dedup,
    near_copies,
    neighbours,
    packing,
    sharding,
    toxicity,
    url_reputation,
)


def test_snapshots_of_longer_conversations_go(spark):
    # Made-up chat turns.
    a = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logged = {1: a[:1], 2: a[:2], 3: a, 4: a, 5: [("user", "hi"), ("assistant", "no")], 6: [("user", None)]}
    rows = [(c, t, role, text) for c, turns in logged.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:2] + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.render_conversations(turns).collect()}
    assert set(got) == {3, 4, 5, 6, None}
    assert got[3].n_turns == 3 and got[3].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello")
    assert chat_format.render_conversations(turns.limit(0)).count() == 0


def test_long_conversations_are_compared_across_parts(spark):
    turns = spark.range(2500).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"))
    longer = turns.union(turns.where("turn < 1700").select(F.lit(2), "turn"))
    longer = longer.select("*", F.lit("user").alias("role"), F.col("turn").cast("string").alias("text"))
    got = chat_format.render_conversations(longer, part_turns=1000).orderBy("part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [(1, 0, 1000), (1, 1, 1000), (1, 2, 500)]
    # Unless asked for, no conversation is cut.
    [whole] = chat_format.render_conversations(longer).collect()
    assert (whole.conv_id, whole.part, whole.n_turns) == (1, 0, 2500) and whole.text.count("<|im_start|>user") == 2500


def test_parts_hold_equally_many_turns_whatever_their_numbers(spark):
    # Made-up chat turns: 35 without id and number, 25 of one number, and three far apart, logged twice.
    rows = [(None, None, "user", f"{i:02}") for i in range(35)] + [(1, 5, "user", f"{i:02}") for i in range(25)]
    rows += [(2, t, "user", "far") for t in (7, 10**6, 10**12)] * 2
    # Half the turns of a number are no start of a conversation; all turns up to a number are.
    rows += [(3, 5, "user", f"{i:02}") for i in range(10)]
    rows += [(4, 5, "user", f"{i:02}") for i in range(25)] + [(4, 6, "user", "more")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = chat_format.render_conversations(turns, part_turns=10).collect()
    sizes = {(r.conv_id, r.part): r.n_turns for r in got}
    assert sizes == {
        (None, 0): 10, (None, 1): 10, (None, 2): 10, (None, 3): 5, (2, 0): 3, (3, 0): 10, (4, 0): 10, (4, 1): 10, (4, 2): 6
    }
    texts = "".join(r.text for r in sorted((r for r in got if r.conv_id is None), key=lambda r: r.part))
    assert texts == "".join(f"<|im_start|>user\n{i:02}<|im_end|>\n" for i in range(35))


def test_only_conversations_that_no_longer_one_begins_with_are_left(spark):
    r = random.Random(11)
    # Made-up chat turns from two words, so that many conversations are starts of others.
    logged = {i: tuple(r.choice("ab") for _ in range(r.randrange(1, 7))) for i in range(150)}
    rows = [(c, k, "user", text) for c, turns in logged.items() for k, text in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    starts = {turns[:k] for turns in logged.values() for k in range(1, len(turns))}
    expected = {c: "".join(f"<|im_start|>user\n{t}<|im_end|>\n" for t in turns) for c, turns in logged.items() if turns not in starts}
    assert 0 < len(expected) < 150
    assert {r.conv_id: r.text for r in chat_format.render_conversations(turns).collect()} == expected


def test_marginals_equal_those_of_all_taggings():
    random_numbers = np.random.default_rng(1)
    scores, step = random_numbers.normal(size=5), np.exp(random_numbers.normal(size=(2, 2)))
    first = np.array([True, False, False, True, False])
    expected, steps = [], np.zeros((2, 2))
    for own in (scores[:3], scores[3:]):
        total, tagged, followed = 0, np.zeros(len(own)), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=len(own)):
            weight = math.exp(sum(s for s, t in zip(own, tags) if t)) * math.prod(step[a, b] for a, b in zip(tags, tags[1:]))
            total, tagged = total + weight, tagged + weight * np.array(tags)
            for pair in zip(tags, tags[1:]):
                followed[pair] += weight
        expected += (tagged / total).tolist()
        steps += followed / total
    chances, forward, backward = toxicity._forward_backward(scores, first, step, 1.0)
    assert np.allclose(chances, expected)
    assert np.allclose(toxicity.expected_steps(forward, backward, first, step), steps)


def test_toxic_texts_are_told_from_clean_ones(spark, odd_documents):
    r = random.Random(5)
    plain = ["".join(r.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = [" ".join(r.choices(plain, k=60) + ["grubble"] * (i % 4 == 0)) for i in range(600)]
    tagger = toxicity.fit(texts[:400], [int(i % 4 == 0) for i in range(400)])
    found = tagger.score(*tagger.tag(texts[400:])) >= 0.5
    assert (found == [i % 4 == 0 for i in range(400, 600)]).mean() > 0.97
    text = "well, you Grubble!"
    row = spark.createDataFrame([(text,)], "t string").select(toxicity.toxicity(spark, F.col("t"), tagger).alias("f")).first()
    assert [text[s.start : s.end] for s in row.f.spans] == ["Grubble"]
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    assert toxicity.without_toxic(odd_documents, labels).count() == odd_documents.count()
    assert toxicity.without_toxic(odd_documents.limit(0), labels).count() == 0


def test_a_repeated_document_is_learnt_from_once(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: list(zip(texts, toxic)))
    documents = spark.range(300).select((F.col("id") % 3).alias("doc_id"), F.format_string("text %03d", "id").alias("text"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(3)], "doc_id long, toxic int")
    learnt = toxicity.fit_documents(documents, labels)
    ids = [r.doc_id for r in labels.where(~toxicity.held_out(F.col("doc_id"))).orderBy("doc_id").collect()]
    assert ids and learnt == [(f"text {297 + i}", i % 2) for i in ids]


def test_toxic_words_of_late_texts_are_learnt(monkeypatch):
    monkeypatch.setattr(toxicity, "STRETCHES", 60)
    r = random.Random(7)
    plain = ["".join(r.choices("abcdefgh", k=6)) for _ in range(300)]
    toxic = [" ".join(r.choices(plain, k=20) + ["grubble" if i < 200 else "snorfix"]) for i in range(240)]
    clean = [" ".join(r.choices(plain, k=20)) for _ in range(400)]
    tagger = toxicity.fit(toxic + clean, [1] * len(toxic) + [0] * len(clean))
    assert tagger.weights.get("snorfix", 0) > 0
    assert (tagger.score(*tagger.tag(toxic[200:])) >= 0.5).mean() > 0.9


def test_patterns_hold_exactly_the_demand():
    demand = {7: 40, 12: 33, 30: 21, 33: 5, 64: 2}
    bins = cutting_stock.plan(demand, 64)
    held = collections.Counter()
    for pattern, times in bins:
        assert sum(size * n for size, n in pattern.items()) <= 64
        for size, n in pattern.items():
            held[size] += n * times
    assert held == demand
    assert sum(times for _, times in bins) <= -(-sum(s * n for s, n in demand.items()) // 64) + 3
    assert cutting_stock.plan({}, 64) == []


def test_packing_is_gapless_and_loses_no_token(spark, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    pieces = packing.pack(odd_documents, path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in [(0, ""), (7, "x" * 30000), (10, "y z " * 9000)]:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() for _, s in sequences)
    lengths = sequences.length.sum().tolist()
    assert all(n == 4096 or n & (n - 1) == 0 and n < 4096 for n in lengths)
    assert packing.pack(odd_documents.limit(0), path).count() == 0


def test_bpe_encodes_as_the_public_library_and_decodes_back(spark, odd_documents, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, byte_bpe.VOCABULARY), "rb") as file:
        codec = byte_bpe.Codec(file.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    r = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "é", "中", "12", "!?", "'ll", "\t ", "<|endoftext|>", "́", "\u00a0", " \u00a0 \u00a0"]
    for _ in range(2000):
        text = "".join(r.choices(parts, k=r.randrange(12)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    ids = np.frombuffer(codec.encode("price \u00a0 \u00a0 10 euros"), "<u4").tolist()
    assert ids == [20888, 11504, 838, 21138]
    rows = odd_documents.select(F.coalesce("text", F.lit("")).alias("text"), byte_bpe.encode(spark, F.col("text")).alias("ids"))
    rows = rows.select("text", byte_bpe.decode(spark, F.col("ids")).cast("string").alias("back"))
    assert rows.where("text != back").count() == 0


def test_common_lines_go_from_every_document(spark, odd_documents):
    texts = [f"own {i}\n Shared Line\t\n\nlast" if i < 10 else "shared line" for i in range(11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.document.doc_id: r for r in line_dedup.drop_common_lines(docs, 11).collect()}
    assert got[0].kept == "own 0\n\nlast" and (got[0].n_lines, got[0].n_dropped) == (4, 1)
    assert got[10].kept == "" and got[10].n_dropped == 1
    assert line_dedup.without_common_lines(odd_documents).exceptAll(odd_documents).count() == 0
    assert line_dedup.drop_common_lines(odd_documents.limit(0)).count() == 0


def test_an_added_shard_only_takes_rows_to_itself(spark, odd_documents):
    keys = spark.range(4000).select(
        sharding.shard_of(F.col("id"), [1, 2, 1]).alias("few"), sharding.shard_of(F.col("id"), [1, 2, 1, 1]).alias("more")
    ).toPandas()
    assert set(keys.more[keys.few != keys.more]) == {3}
    assert abs((keys.few == 1).mean() - 0.5) < 0.05
    dealt = sharding.deal(odd_documents, "doc_id", [1.0] * 3).toPandas()
    assert len(dealt) == odd_documents.count()
    assert all(sorted(s) == list(range(len(s))) for _, s in dealt.groupby("shard").slot)


def test_block_tables_find_all_fingerprints_in_the_radius(spark):
    r = random.Random(3)
    base = [r.getrandbits(128) for _ in range(20)]
    prints = {b ^ sum({1 << r.randrange(128) for _ in range(r.randrange(6))}) for b in base for _ in range(6)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(p >> 64), signed(p & (1 << 64) - 1)) for p in prints]
    table = spark.createDataFrame(rows, "bits_a long, bits_b long")
    expected = sum((a ^ b).bit_count() <= 3 for a in prints for b in prints)
    assert fingerprints.search(table, table).count() == expected


def test_next_row_wraps_around_and_copes_with_ties(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BAND_ROWS", 3)
    rows = [(i * i, f"t{i}") for i in range(20)] + [(None, "none")]
    got = fingerprints.with_next(spark.createDataFrame(rows, "n long, t string"), "n", "t", "t").collect()
    order = [t for _, t in sorted(rows[:-1], reverse=True)] + ["none"]
    assert {r.t: r.next for r in got} == dict(zip(order, order[1:] + order[:1]))


def test_bands_stay_short_with_far_off_and_null_numbers(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BAND_ROWS", 5)
    rows = [(i, f"t{i:02}") for i in range(40)] + [(10**15, "far")] + [(None, f"u{i:02}") for i in range(40)]
    got = fingerprints.with_next(spark.createDataFrame(rows, "n long, t string"), "n", "t", "t").collect()
    assert max(collections.Counter(r.band for r in got).values()) <= 10
    order = ["far"] + [f"t{i:02}" for i in reversed(range(40))] + [f"u{i:02}" for i in range(40)]
    assert {r.t: r.next for r in got} == dict(zip(order, order[1:] + order[:1]))


def test_rules_win_over_reputation_and_small_hosts_follow_their_domain(spark):
    rules = [("good.org", "/", "allow"), ("good.org", "/bad", "block"), ("evil.net", "/a", "block")]
    urls = ["http://X.good.org/1", "http://good.org/bad/2#x", None, "nothing", "ftp://notgood.org/"]
    urls += [f"http://h{i}.evil.net/a{i}" for i in range(60)] + ["http://new.evil.net/b?c"]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    got = {r.page.url: r for r in url_reputation.judge(pages, rules).collect()}
    assert (got[urls[0]].host, got[urls[0]].rule, got[urls[0]].verdict) == ("x.good.org", "good.org/", "allow")
    assert (got[urls[1]].path, got[urls[1]].verdict) == ("/bad/2", "block")
    assert got["ftp://notgood.org/"].rule is None
    assert (got[urls[-1]].rule, got[urls[-1]].verdict) == (None, "block")
    assert (got[None].host, got[None].path) == ("", "")
    assert url_reputation.judge(pages.limit(0), rules).count() == 0


def test_near_copies_equal_brute_force(spark):
    r = random.Random(4)
    base = [r.getrandbits(64) for _ in range(30)]
    prints = list({b ^ sum({1 << r.randrange(64) for _ in range(r.randrange(7))}) for b in base for _ in range(12)})
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "bits long")
    found = components.connected_components(near_copies.near_fingerprints(table)).collect()
    root = {signed(p): signed(p) for p in prints} | {r.node: r.root for r in found}
    group = {p: p for p in prints}
    for _ in prints:
        changed = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
        if changed == group:
            break
        group = changed
    assert all((root[signed(a)] == root[signed(b)]) == (group[a] == group[b]) for a in prints for b in prints)


def test_near_copies_of_odd_documents(spark, odd_documents):
    groups = near_copies.group_near_copies(odd_documents)
    assert groups.count() == odd_documents.count()
    assert {r.doc_id: r.component_id for r in groups.collect()}[9] == 8
    kept = near_copies.without_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {None, 0, 4, 5, 6, 7, 8, 10}
    assert near_copies.group_near_copies(odd_documents.limit(0)).count() == 0


def test_neighbours_are_exact_on_a_small_table(spark):
    r = np.random.default_rng(6)
    vectors = r.normal(size=(80, 8))
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(100, vectors[1].tolist(), ""), (101, None, ""), (102, [0.0] * 8, ""), (103, [float("nan")] * 8, ""), (104, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = neighbours.search(table, F.col("vec_id") % 10 == 0).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 80, 10):
        near = {i: float(units[i] @ units[q]) for i in range(80) if i != q} | {100: float(units[1] @ units[q])}
        expected = sorted(near, key=lambda i: (-round(near[i], 12), i))[:5]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == expected
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


def test_ties_of_neighbours_go_to_the_smaller_id(spark):
    r = np.random.default_rng(8)
    # One query, two nearer vectors, and a dozen that point the same way at different lengths.
    rows = [(0, [1.0, 0.0, 0.0]), (90, [1.0, 0.1, 0.0]), (91, [1.0, 0.2, 0.0])]
    rows += [(int(i), [2.0**k, 2.0**k, 0.0]) for k, i in enumerate(r.permutation(np.arange(1, 13)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(x.rank, x.vec_id) for x in got] == [(1, 90), (2, 91), (3, 1), (4, 2), (5, 3)]


def test_simhash_of_short_texts():
    assert near_copies.simhash("") == near_copies.simhash(" \n\t") == 0
    assert near_copies.simhash("A  b\tC d") == near_copies.simhash("a b c d") != near_copies.simhash("a b c e")
