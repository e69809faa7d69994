"""Find toxic words in context and score whole texts by them.

Labels say which documents are toxic, not which words. Words and word beginnings
that toxic documents share far beyond chance mark the toxic tokens of a sample;
a linear-chain conditional random field learns to tag them from word features
and from the tag before. Forward-backward marginals give each token's chance of
being toxic, and a logistic curve over their sum and peak gives the document's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm import tables

# Labelled documents the tagger is fitted on, and stretches of so many tokens taken from them.
SAMPLE_DOCUMENTS = 5000
STRETCHES = 6000
STRETCH_TOKENS = 64
FIT_ROUNDS = 60
# One labelled document in so many is never learnt from.
FOLDS = 5
# Words whose weight a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_words = re.compile(r"\w+").findall


def features(word: str) -> list[str]:
    """The word, its beginnings of four and five letters and its last three, told apart by a sign."""
    word = word.lower()
    return [word, f"{word[:4]}-", f"{word[:5]}--", f"-{word[-3:]}"]


def _chain(odds: np.ndarray, first: np.ndarray, step: np.ndarray, start: float) -> np.ndarray:
    """Odds of tag 1 to tag 0 in the forward messages of chains laid end to end.

    ``odds`` holds each token's own odds, ``first`` marks where a chain begins.
    The tokens are laid out in rows that are walked side by side: once to find
    what each row does to any message, then with the message that reaches it.
    """
    n = len(odds)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    size = rows * width

    def columns(values: np.ndarray, fill: float) -> np.ndarray:
        return np.concatenate((values, np.full(size - n, fill))).reshape(rows, width).T.copy()

    to0, to1 = columns(np.where(first, 1.0, step[0, 0]), 1.0), columns(odds * np.where(first, start, step[0, 1]), 1.0)
    from1to0 = columns(np.where(first, 1.0, step[1, 0]), 1.0)
    from1to1 = columns(odds * np.where(first, start, step[1, 1]), 1.0)
    a, b = np.ones(rows), np.zeros(rows)  # what a message of tag 0 becomes
    c, d = np.zeros(rows), np.ones(rows)  # what a message of tag 1 becomes
    for i in range(width):
        a, b = to0[i] * a + from1to0[i] * b, to1[i] * a + from1to1[i] * b
        c, d = to0[i] * c + from1to0[i] * d, to1[i] * c + from1to1[i] * d
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    reaching, message = np.empty(rows), 1.0
    for k, (w, x, y, z) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        reaching[k] = message
        message = (x + z * message) / (w + y * message)
    out = np.empty((width, rows))
    for i in range(width):
        reaching = (to1[i] + from1to1[i] * reaching) / (to0[i] + from1to0[i] * reaching)
        out[i] = reaching
    return out.T.reshape(-1)[:n]


def _forward_backward(
    scores: np.ndarray, first: np.ndarray, step: np.ndarray, start: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's chance of tag 1, and the messages that reach it from both sides, its own odds included."""
    odds = np.exp(np.clip(scores, -30, 30))
    last = np.concatenate((first[1:], [True]))
    forward = _chain(odds, first, step, start)
    backward = _chain(odds[::-1], last[::-1], step.T, 1.0)[::-1]
    both = forward * backward / odds
    return both / (1 + both), forward, backward


def marginals(scores: np.ndarray, first: np.ndarray, step: np.ndarray, start: float) -> np.ndarray:
    """Each token's chance of tag 1. ``scores`` are log odds; ``step[i, j]`` weighs tag j after tag i."""
    return _forward_backward(scores, first, step, start)[0]


def expected_steps(forward: np.ndarray, backward: np.ndarray, first: np.ndarray, step: np.ndarray) -> np.ndarray:
    """How often tag j is expected to follow tag i, over all neighbouring tokens of all chains."""
    after = ~first[1:]
    before, ahead = forward[:-1][after], backward[1:][after]
    pairs = np.stack((
        np.full(len(before), step[0, 0]), step[0, 1] * ahead, step[1, 0] * before, step[1, 1] * before * ahead
    ))
    return (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


@dataclass
class Tagger:
    """Feature weights, tag transitions and the curve from marginals to a document's score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    step: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    start: float = 1.0
    curve: np.ndarray = field(default_factory=lambda: np.array([-8.0, 0.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict)

    def word_scores(self, words: list[str]) -> np.ndarray:
        known, weight = self.known, self.weights.get
        for word in set(words).difference(known):
            known[word] = self.bias + sum(weight(f, 0.0) for f in features(word))
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of all tokens of all texts, end to end, and the number of tokens of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        scores, sizes = [], []
        for text in texts:
            words = _words(text)
            sizes.append(len(words))
            scores.append(self.word_scores(words))
        sizes = np.array(sizes)
        scores = np.concatenate(scores) if scores else np.empty(0)
        if not len(scores):
            return scores, sizes
        first = np.zeros(len(scores), bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        return marginals(scores, first, self.step, self.start), sizes

    @staticmethod
    def evidence(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per text: 1, the logarithm of the expected toxic tokens, and the log odds of the likeliest."""
        total, peak = np.zeros(len(sizes)), np.zeros(len(sizes))
        if len(chances):
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            total[sizes > 0] = np.add.reduceat(chances, starts)
            peak[sizes > 0] = np.maximum.reduceat(chances, starts)
        peak = np.clip(peak, 1e-6, 1 - 1e-6)
        return np.stack((np.ones(len(sizes)), np.log(total + 1e-3), np.log(peak / (1 - peak))), axis=1)

    def score(self, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(chances, sizes) @ self.curve, -30, 30)))


class Coded:
    """Texts as arrays of word numbers, and the numbers of each word's features."""

    def __init__(self, texts: list[str]) -> None:
        numbers: dict[str, int] = {}
        self.texts = [
            np.fromiter((numbers.setdefault(w, len(numbers)) for w in _words(text.lower())), np.int32) for text in texts
        ]
        self.names: dict[str, int] = {}
        name = self.names.setdefault
        self.features = np.array(
            [[name(f, len(self.names)) for f in features(word)] for word in numbers], np.int32
        ).reshape(-1, 4)


def telling_features(coded: Coded, toxic: np.ndarray) -> np.ndarray:
    """Marks words and beginnings that toxic texts share too often for chance, given how many there are."""
    seen = np.zeros((2, len(coded.names)))
    for words, label in zip(coded.texts, toxic):
        seen[label, np.unique(coded.features[np.unique(words), :3])] += 1
    clean, n = seen
    own, share = n / np.maximum(n + clean, 1), toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = n * np.log(own / share) + np.where(clean > 0, clean * np.log((1 - own) / (1 - share)), 0)
    return (own > 0.8) & (gain > np.log(20 * max(1, (n + clean > 0).sum())))


def covering(stretches: list[tuple[int, int]], marked: list[set[int]], wanted: int) -> list[tuple[int, int]]:
    """Choose among stretches, given by text and place, so that every marked word is in one of them.

    What room is left goes to the texts in turn, one stretch each, in a random order.
    """
    shuffled = np.random.default_rng(0).permutation(len(stretches))
    earlier = Counter()
    rounds = []
    for text, _ in stretches:
        rounds.append(earlier[text])
        earlier[text] += 1
    seen, needed, others = set(), [], []
    for k in sorted(range(len(stretches)), key=lambda k: (rounds[k], shuffled[k])):
        (others if marked[k] <= seen else needed).append(k)
        seen |= marked[k]
    return [stretches[k] for k in sorted(needed + others[: max(0, wanted - len(needed))])]


def fit(texts: list[str], toxic: list[int]) -> Tagger:
    """Fit a tagger to whole texts with labels 0 and 1. Without both labels it calls nothing toxic."""
    labels = np.array(toxic, int)
    tagger = Tagger()
    if not len(labels) or labels.min() == labels.max():
        return tagger
    coded = Coded(texts)
    told = telling_features(coded, labels)[coded.features[:, :3]].any(axis=1)
    marked = [told[words] & bool(label) for words, label in zip(coded.texts, labels)]
    # Stretches with toxic tokens first, then as many others as there is room for, both spread over the sample.
    spans = [(d, i) for d, words in enumerate(coded.texts) for i in range(0, len(words), STRETCH_TOKENS)]
    hit = [s for s in spans if marked[s[0]][s[1] : s[1] + STRETCH_TOKENS].any()]
    toxic_words = [set(coded.texts[d][i : i + STRETCH_TOKENS][marked[d][i : i + STRETCH_TOKENS]].tolist()) for d, i in hit]
    hit = covering(hit, toxic_words, STRETCHES // 2)
    rest = [s for s in spans if not labels[s[0]]]
    spans = hit + rest[:: max(1, len(rest) // max(STRETCHES // 2, STRETCHES - len(hit)))]
    if spans:
        tokens = [coded.texts[d][i : i + STRETCH_TOKENS] for d, i in spans]
        first = np.zeros(sum(map(len, tokens)), bool)
        first[np.cumsum([0, *map(len, tokens[:-1])])] = True
        tags = np.concatenate([marked[d][i : i + STRETCH_TOKENS] for d, i in spans]).astype(float)
        _climb(tagger, coded, np.concatenate(tokens), tags, first)
    del coded, marked

    sample = [k for k in range(len(texts)) if labels[k] or k % 4 == 0]
    evidence = [tagger.evidence(*tagger.tag([texts[k] for k in sample[i : i + 256]])) for i in range(0, len(sample), 256)]
    tagger.curve = _logistic(np.concatenate(evidence), labels[sample], np.where(labels[sample] == 1, 1.0, 4.0))
    tagger.known.clear()
    return tagger


def _climb(tagger: Tagger, coded: Coded, tokens: np.ndarray, tags: np.ndarray, first: np.ndarray) -> None:
    """Raise the likelihood of the tags by gradient steps on feature weights and transitions."""
    unique, of_word = np.unique(tokens, return_inverse=True)
    of_feature = coded.features[unique]
    weights, speed = np.zeros(len(coded.names)), np.full(len(coded.names), 1e-2)
    bias, moves = -3.0, np.zeros((2, 2))
    n, after = len(tokens), ~first[1:]
    t, u = tags[:-1][after], tags[1:][after]
    seen = np.array([[((1 - t) * (1 - u)).sum(), ((1 - t) * u).sum()], [(t * (1 - u)).sum(), (t * u).sum()]])
    for _ in range(FIT_ROUNDS):
        scores = (bias + weights[of_feature].sum(axis=1))[of_word]
        chances, forward, backward = _forward_backward(scores, first, np.exp(moves), 1.0)
        error = np.bincount(of_word, tags - chances, len(unique))
        slope = np.bincount(of_feature.ravel(), np.repeat(error, 4), len(weights)) - 0.1 * weights
        speed += slope**2
        weights += 0.5 * slope / np.sqrt(speed)
        bias += 2 * error.sum() / n
        moves += (seen - expected_steps(forward, backward, first, np.exp(moves))) / n
    tagger.weights = {name: float(weights[k]) for name, k in coded.names.items() if abs(weights[k]) > 1e-2}
    tagger.bias, tagger.step = float(bias), np.exp(moves)


def _logistic(inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a light ridge."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (labels - chance)) - 0.1 * weights
        bend = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def fit_documents(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Tagger:
    """Fit a tagger on at most ``sample`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        # One text for each id, however often the id is repeated.
        .groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).toArrow().sort_by("doc_id")
    )
    return fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())


RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())
    ]))),
])


def toxicity(spark: SparkSession, text: Column, tagger: Tagger) -> Column:
    """Score from 0 to 1 of a text column, and where in the text its toxic words stand.

    Whole texts are tagged. Spans are offsets in code points. Null and empty
    texts, and texts without words, get the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf(RESULT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = shared.value
        for batch in batches:
            scores, spans = [], []
            texts = batch.tolist()
            # A few hundred texts at a time keep memory low whatever their length.
            for at in range(0, len(texts), 256):
                part = texts[at : at + 256]
                chances, sizes = tagger.tag(part)
                scores += tagger.score(chances, sizes).tolist()
                for text, own in zip(part, np.split(chances, np.cumsum(sizes)[:-1])):
                    found = np.flatnonzero(own >= 0.5)
                    places = [m.span() for m in re.finditer(r"\w+", text)] if len(found) else []
                    spans.append([{"start": places[i][0], "end": places[i][1]} for i in found])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return scored(F.coalesce(text, F.lit("")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is more likely clean than toxic, judged by a tagger fitted on them."""
    tagger = fit_documents(documents, labels)
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("document"),
        toxicity(documents.sparkSession, documents["text"], tagger).alias("found"),
    )
    return rows.where(F.col("found.score") < 0.5).select(*[F.col("document")[c].alias(c) for c in documents.columns])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, the label it predicts and where the toxic words are."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    tagger = fit_documents(documents, tables.read(spark, tables_dir, "labels"))
    found = documents.select("doc_id", toxicity(spark, F.col("text"), tagger).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans",
    )
