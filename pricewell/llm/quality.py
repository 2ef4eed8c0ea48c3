"""A text classifier of supervised subword embeddings.

Words and character trigrams are hashed to vectors; a document
is the mean of its vectors, and a softmax layer gives its class.  Vectors and
layer are learned together by stochastic gradient descent in numpy on a
bounded labelled sample.  To score, each vector is multiplied with the layer
once, so a document needs one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewell.llm.tokens import hash_words

SAMPLE = 6000
_BITS = 16
_WIDTH = 8
_EPOCHS = 6
_RATE = 0.3


@dataclass
class Classifier:
    """``weights`` holds what each feature adds to the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text)
        odds = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def features(text: str | None) -> np.ndarray:
    """Buckets of all features of a whole text, with repeats."""
    data = (text or "").encode()
    words = hash_words(data)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = (raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)) if len(raw) > 2 else raw[:0]
    grams = grams * np.uint32(2654435761) >> np.uint32(32 - _BITS)
    return np.concatenate((grams, (words >> np.uint64(64 - _BITS)).astype(np.uint32)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(features(t.as_py()), return_counts=True) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
             pa.array([(c / max(c.sum(), 1)).astype(np.float32) for _, c in found], pa.list_(pa.float32())),
             batch.column(1)], ["feature", "share", "label"])


def train(sample: DataFrame) -> Classifier:
    """Fit the classifier to ``text, label`` rows, which must be few enough
    for one machine (a few kilobytes each).  Rows are put in a fixed order
    first, so the same sample gives the same model.  Without rows every score
    is 0.5; with one label only, scores lean to it."""
    table = sample.mapInArrow(_count_features, "feature array<int>, share array<float>, label long").toArrow()
    rows = [(f.values.to_numpy(), s.values.to_numpy(), y.as_py())
            for f, s, y in zip(*(table.column(i) for i in range(3)), strict=True) if len(f)]
    rows.sort(key=lambda r: (len(r[0]), r[0].tobytes(), r[2]))
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.5, (1 << _BITS, _WIDTH)).astype(np.float32)
    layer = np.zeros((_WIDTH + 1, 2), np.float32)
    moved, layer_moved = np.full(len(vectors), 1e-8, np.float32), np.full_like(layer, 1e-8)
    for _ in range(_EPOCHS if rows else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 32):
            batch = [rows[i] for i in order[at : at + 32]]
            feature = np.concatenate([f for f, _, _ in batch])
            share = np.concatenate([s for _, s, _ in batch])[:, None]
            size = [len(f) for f, _, _ in batch]
            means = np.ones((len(batch), _WIDTH + 1), np.float32)
            means[:, :-1] = np.add.reduceat(vectors[feature] * share, np.cumsum([0, *size[:-1]]))
            odds = means @ layer
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(batch)), [y for _, _, y in batch]] -= 1
            pull = np.repeat(chance @ layer[:-1].T, size, axis=0) * share
            used, place = np.unique(feature, return_inverse=True)
            step = np.stack([np.bincount(place, pull[:, i], len(used)) for i in range(_WIDTH)], axis=1)
            moved[used] += (step**2).mean(axis=1)
            vectors[used] -= _RATE * step / np.sqrt(moved[used])[:, None]
            slope = means.T @ chance / len(batch)
            layer_moved += slope**2
            layer -= _RATE * slope / np.sqrt(layer_moved)
    toward = layer[:, 1] - layer[:, 0]
    return Classifier(vectors @ toward[:-1], float(toward[-1]))


def _score(batches: Iterator[pa.RecordBatch], model: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``: how likely label 1
    is, from the whole text.  Null and empty texts have the model's bias."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _score(batches, model), "doc_id long, score double")


def keep_accepted(docs: DataFrame, model: Classifier, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""
    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.filter(pa.array([model.score(t.as_py()) >= least for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)
