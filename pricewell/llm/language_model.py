"""Score texts with a log-bilinear language model over a counted vocabulary.

Every word of the training texts is counted.  Words that make up a certain share
of all tokens are classes of their own; the others fall into classes by their last
two bytes.  A neural model predicts the class of a word from the two before it:
each context has a vector per position, and the class whose output vector matches
their sum best is likeliest.  Within a class, words share its probability by their
smoothed counts.

How a word is treated depends on its own count and share alone, not on how many
other words there are.  As a share can be reached by so many words only, it also
bounds what every task holds.

The model is trained on all training texts by noise-contrastive estimation,
in numpy: a start on a small sample, then one pass in which every task trains
on through its own texts, and each vector is averaged over the tasks by how often
they saw it.  As contexts, words with a larger share stand for themselves and the
others for their ending, so that the normalisers of all pairs of contexts fit one
table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewell.llm.tables import materialize
from pricewell.llm.tokens import hash_words, word_bounds

END = 1  # stands for the end of a text among the word hashes
_ENDINGS = 256
# The least shares of all tokens with which a word is a context of its own, is a
# class of its own, and has its count sent to every task instead of joined: at most
# 10 thousand, one million and four million words can have them.
_CONTEXT_SHARE, _CLASS_SHARE, _HELD_SHARE = 1e-4, 1e-6, 2.5e-7
_OFTEN = 20  # and the least count with which a word is a class or context
_WIDTH = 16
_NOISE = 64
_BATCH = 4096
WARM_TEXTS = 500
_COLUMNS = [f"v{i}" for i in range(_WIDTH + 1)]


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text, A-Z lower-cased, then the end; and the class of
    each word's ending."""
    data = (text or "").encode().lower()
    start, end = word_bounds(data)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    before = np.where(end - start > 1, raw[end - 2], 0) if len(end) else end.astype(np.uint32)
    ending = (raw[end - 1] * np.uint32(40503) + before.astype(np.uint32) * np.uint32(30011)) >> np.uint32(5) & np.uint32(_ENDINGS - 1)
    return np.append(hash_words(data), np.uint64(END)), np.append(ending, 0).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(t.as_py()) for t in batch.column(0)]
        if found:
            word, at, count = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
            ending = np.concatenate([e for _, e in found])[at]
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "ending": ending, "count": count})


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, ending, count`` of every distinct token of ``text`` rows."""
    return materialize(
        texts.mapInArrow(_counts, "word long, ending long, count long")
        .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("count").alias("count")), "word-counts")


@dataclass
class Vocabulary:
    """Totals, and the words held by every task, sorted by hash, with count and class."""

    total: int
    distinct: int
    word: np.ndarray
    count: np.ndarray
    group: np.ndarray
    mass: np.ndarray  # smoothed count of each class
    context: np.ndarray  # what each class is as a context
    own: int  # classes of one word; those of endings follow
    contexts: int

    def find(self, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is held here, its count if so, and its class."""
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        held = self.word[at] == words
        return held, np.where(held, self.count[at], 0), np.where(held, self.group[at], self.own + ending)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read off ``word_counts`` what every task needs."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    held = counts.where((F.col("count") >= total * _HELD_SHARE) | (F.col("word") == END)).toArrow()
    word, ending, count = (held.column(c).to_numpy() for c in ("word", "ending", "count"))
    if END not in word:
        word, ending, count = np.append(word, END), np.append(ending, 0), np.append(count, 0)
    order = np.lexsort((word, -count, word != END))
    word, ending, count = word[order].view(np.uint64), ending[order], count[order]
    # The end comes first, whatever its count; the others fall by count.
    own, alone = (1 + int((count[1:] >= max(_OFTEN, total * share)).sum()) for share in (_CLASS_SHARE, _CONTEXT_SHARE))
    place = np.arange(len(word))
    group = np.where(place < own, place, own + ending)
    context = np.append(np.where(place < alone, place, alone + ending)[:own], alone + np.arange(_ENDINGS))
    mass = np.full(own + _ENDINGS, 0.5)
    for row in counts.groupBy("ending").agg(F.sum(F.col("count") + 0.5).alias("mass")).collect():
        mass[own + row["ending"]] += row["mass"]
    np.subtract.at(mass, own + ending[:own], count[:own] + 0.5)
    mass[:own] = count[:own] + 0.5
    order = np.argsort(word)
    return Vocabulary(total, distinct, word[order], count[order], group[order], np.maximum(mass, 0.5), context, own,
                      alone + _ENDINGS)


class LogBilinear:
    """One row of values for each context one word back, each two words back and
    each class: its vector, and for a class its bias."""

    def __init__(self, words: Vocabulary):
        rng = np.random.default_rng(13)
        self.contexts = words.contexts
        self.noise = words.mass / words.mass.sum()
        self.values = rng.normal(0, 0.1, (2 * self.contexts + len(self.noise), _WIDTH + 1)).astype(np.float32)
        self.values[: 2 * self.contexts, -1] = 0
        self.values[2 * self.contexts :, -1] = np.log(self.noise)
        # Squared slopes so far, of vector and bias. A class starts as if noise had
        # hit it once; else rare words, which noise seldom hits, would only rise.
        self.moved = np.full((len(self.values), 2), 1e-4, np.float32)
        self.moved[2 * self.contexts :] = 1, _NOISE**2

    def train(self, near: np.ndarray, far: np.ndarray, word: np.ndarray, rate: float = 0.1) -> None:
        """One pass of noise-contrastive estimation in minibatches that share
        their noise words, with a step size for each row; goes on from the
        values and step sizes of the pass before."""
        rng = np.random.default_rng(len(word))
        order = rng.permutation(len(word))
        log_noise = np.log(self.noise * _NOISE).astype(np.float32)
        sums = np.cumsum(self.noise)
        vector, bias = self.values[:, :-1], self.values[:, -1]

        def step(part: np.ndarray, seen: np.ndarray, at: np.ndarray, slope: np.ndarray) -> None:
            rows, at = np.unique(at, return_inverse=True)
            width = slope.shape[1]
            slope = np.bincount((at[:, None] * width + np.arange(width)).ravel(), slope.ravel(), len(rows) * width)
            slope = slope.reshape(-1, width)
            seen[rows] += (slope**2).mean(axis=1)
            part[rows] += rate * slope / np.sqrt(seen[rows])[:, None]

        for at in range(0, len(order), _BATCH):
            pick = order[at : at + _BATCH]
            a, b, w = near[pick], far[pick] + self.contexts, word[pick]
            fake = np.minimum(np.searchsorted(sums, rng.random(_NOISE)), len(sums) - 1)
            both = np.concatenate((w, fake)) + 2 * self.contexts
            out, level = vector[both], bias[both] - log_noise[both - 2 * self.contexts]
            context = vector[a] + vector[b]
            right = 1 / (1 + np.exp((context * out[: len(w)]).sum(axis=1) + level[: len(w)]))
            wrong = -1 / (1 + np.exp(-level[len(w) :] - context @ out[len(w) :].T))
            back = right[:, None] * out[: len(w)] + wrong @ out[len(w) :]
            step(vector, self.moved[:, 0], both, np.concatenate((right[:, None] * context, wrong.T @ context)))
            step(self.values[:, -1:], self.moved[:, 1], both, np.concatenate((right, wrong.sum(axis=0)))[:, None])
            step(vector, self.moved[:, 0], np.concatenate((a, b)), np.concatenate((back, back)))

    def normalisers(self) -> np.ndarray:
        """The log of the summed strengths of all classes after each pair of
        contexts, one and two words back."""
        one, two = self.values[: 2 * self.contexts, :-1].reshape(2, self.contexts, _WIDTH)
        classes = self.values[2 * self.contexts :]
        parts = [classes[at : at + _BATCH] for at in range(0, len(classes), _BATCH)]
        near = lambda c: one @ c[:, :-1].T + c[:, -1]
        far = lambda c: two @ c[:, :-1].T
        high = [np.max([f(c).max(axis=1) for c in parts], axis=0)[:, None] for f in (near, far)]
        total = sum(np.exp(near(c) - high[0]) @ np.exp(far(c) - high[1]).T for c in parts)
        return np.log(total) + high[0] + high[1].T

    def chances(self, norm: np.ndarray, near: np.ndarray, far: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log10 probability of each class after its two contexts."""
        context = self.values[near, :-1] + self.values[far + self.contexts, :-1]
        out = self.values[word + 2 * self.contexts]
        return ((context * out[:, :-1]).sum(axis=1) + out[:, -1] - norm[near, far]) / np.float32(math.log(10))


def _contexts(group: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Contexts one and two words back; before a text stands its end."""
    group = words.context[group]
    return np.concatenate(([0], group[:-1])), np.concatenate(([0, 0], group[:-2]))[: len(group)]


def _train_part(batches: Iterator[pa.RecordBatch], words: Vocabulary, model: LogBilinear) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(len(model.values), np.int64)
    for batch in batches:
        groups = [words.find(*tokens(t.as_py()))[2] for t in batch.column(0)]
        if groups:
            near, far = zip(*(_contexts(g, words) for g in groups), strict=True)
            near, far, group = map(np.concatenate, (near, far, groups))
            model.train(near, far, group)
            for at in (near, far + words.contexts, group + 2 * words.contexts):
                seen += np.bincount(at, minlength=len(seen))
    place = np.flatnonzero(seen)
    for at in range(0, len(place), _BATCH):
        rows = place[at : at + _BATCH]
        values = (model.values[rows] * seen[rows, None]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *map(pa.array, values.T.copy())],
                                         ["place", "seen", *_COLUMNS])


def train(texts: DataFrame, words: Vocabulary) -> LogBilinear:
    """Fit the model to all ``text`` rows.  Without rows it stays a start
    value that still gives proper probabilities."""
    model = LogBilinear(words)
    place = F.xxhash64("text")
    last = texts.select(place.alias("place")).orderBy("place").limit(WARM_TEXTS).agg(F.max("place")).first()[0]
    few = texts.where(place <= (0 if last is None else last)).dropDuplicates(["text"]).repartition(1)
    for whole in (few, texts):
        parts = (whole.mapInArrow(lambda batches, m=model: _train_part(batches, words, m),
                                  ", ".join(["place long", "seen long", *(f"{c} double" for c in _COLUMNS)]))
                 .groupBy("place").agg(*((F.sum(c) / F.sum("seen")).alias(c) for c in _COLUMNS)).toArrow())
        values = model.values.copy()
        values[parts.column(0).to_numpy()] = np.stack([parts.column(c).to_numpy() for c in _COLUMNS], axis=1)
        model = LogBilinear(words)
        model.values = values
    return model


def _score(batches: Iterator[pa.RecordBatch], words: Vocabulary, model: LogBilinear,
           norm: np.ndarray) -> Iterator[pa.RecordBatch]:
    log_mass = np.log10(words.mass)
    for batch in batches:
        rows = []
        for text in batch.column(1):
            word, ending = tokens(text.as_py())
            held, count, group = words.find(word, ending)
            smooth = np.where(held, np.log10(count + 0.5), 0.0)
            inner = (smooth - log_mass[group])[group >= words.own].sum()
            chance = model.chances(norm, *_contexts(group, words), group).sum(dtype=np.float64)
            rare, times = np.unique(word[~held], return_counts=True)
            rows.append((len(word), int(np.count_nonzero(count)), smooth.sum(), chance + inner, rare.view(np.int64), times))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, columns, kinds)],
            ["doc_id", "n_tokens", "n_held", "smooth", "model", "rare", "times"])


def score_documents(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: LogBilinear) -> DataFrame:
    """Score every row of ``doc_id, text``; a null text is an empty one.

    Returns ``doc_id, n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``base_score`` and ``score``: the log10 probability of the
    text by smoothed counts alone and by the model.  Counts of words that
    tasks do not hold are joined.
    """
    norm = model.normalisers()
    rows = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(lambda batches: _score(batches, words, model, norm),
                    "doc_id long, n_tokens long, n_held long, smooth double, model double, rare array<long>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
            .join(counts.select(F.col("word").alias("rare"), "count"), "rare", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("known"),
                                F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    every = math.log10(words.total + 0.5 * (words.distinct + 1))
    return rows.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("smooth") + more - F.col("n_tokens") * every).alias("base_score"), (F.col("model") + more).alias("score"))
