"""Remove passages that a document shares with an earlier one.

Every run of ``window`` words is looked up by hash among those of all earlier
documents; the lookup is spread over the cluster:

1. Every window of words has an anchor, its smallest short n-gram by hash.
   Equal windows have equal anchors, and neighbouring windows mostly share
   one, so anchors are a small part of the text.
2. Only windows whose anchor occurs in several documents are looked up in
   full; the index gives the earliest document that holds each.
3. Neighbouring matches with the same reference are joined into one factor.
   Windows across a factor's boundary are looked up like all others, so a
   passage is found even if its halves match different references; such
   factors can overlap.

Within a batch, repeats are combined before the shuffle: however common a
passage is, a lookup group has at most two rows from each batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricewell.llm.tokens import hash_ngrams, hash_words

WINDOW = 50
_ANCHOR = 4


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` words, the least hash of its n-grams."""
    size = min(_ANCHOR, window)
    least, have, want = hash_ngrams(words, size), 1, window - size + 1
    if len(words) < window:
        return least[:0]
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def _rows(keys: list[np.ndarray], ids: np.ndarray, first: int) -> pa.RecordBatch:
    """``key, doc, earlier`` for the keys of each document of a batch.

    The least ``first`` documents of a key stand for the batch in the shuffle
    (``earlier`` is null); the others already know an earlier document.
    """
    key = np.concatenate([*keys, np.zeros(0, np.uint64)])
    doc = np.repeat(ids, [len(k) for k in keys])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    start = np.flatnonzero(new)[np.cumsum(new) - 1] if len(key) else order
    stands = (np.arange(len(key)) - start < first) | (doc == doc[start])
    return pa.RecordBatch.from_pydict(
        {"key": key.view(np.int64), "doc": doc, "earlier": pa.array(doc[start], mask=stands)})


def _anchor_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(window_anchors(hash_words((t.as_py() or "").encode()), window)) for t in batch.column(1)]
        yield _rows(found, batch.column(0).to_numpy(), 2)


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        batch = batch.filter(batch.column(2).is_valid())
        for text, anchors in zip(batch.column(1), batch.column(2), strict=True):
            words = hash_words(text.as_py().encode())
            wanted = np.sort(anchors.values.to_numpy().view(np.uint64))
            own = window_anchors(words, window)
            at = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            found.append(np.unique(hash_ngrams(words, window)[wanted[at] == own]))
        yield _rows(found, batch.column(0).to_numpy(), 1)


def factors(found: np.ndarray, reference: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Factors ``(first word, words, reference)`` of a document whose
    windows ``found`` are held by the documents in ``reference``."""
    at = np.flatnonzero(found)
    if not len(at):
        return []
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(reference[at]) != 0)) + 1
    first, last = at[np.r_[0, cut]], at[np.r_[cut - 1, len(at) - 1]]
    return list(zip(first.tolist(), (last - first + window).tolist(), reference[first].tolist(), strict=True))


def _parse(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"doc_id": batch.column(0), "n_words": [], "n_removed": [], "kept_text": [], "spans": []}
        for text, hits in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            words, spans = data.split(), []
            gone = np.zeros(len(words) + 1, np.int64)
            if hits.is_valid:
                keys = hits.values.field("key").to_numpy().view(np.uint64)
                order = np.argsort(keys)
                keys, refs = keys[order], hits.values.field("reference").to_numpy()[order]
                own = hash_ngrams(hash_words(data), window)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                spans = factors(keys[at] == own, refs[at], window)
                for first, size, _ in spans:
                    gone[first] += 1
                    gone[first + size] -= 1
                gone = np.cumsum(gone)
            kept = [w for w, g in zip(words, gone, strict=False) if not g] if spans else words
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept_text"].append(b" ".join(kept).decode())
            out["spans"].append([dict(zip(("first_word", "words", "reference"), s, strict=True)) for s in spans])
        spans = pa.list_(pa.struct({"first_word": pa.int64(), "words": pa.int64(), "reference": pa.int64()}))
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) if k != "spans" else pa.array(v, spans) for k, v in out.items()] if len(batch) else
            [out["doc_id"], *(pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), spans))], list(out))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts
    in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id, text``.  Returns for every row ``doc_id, n_words,
    n_removed, kept_text`` (remaining words joined by one space) and ``spans``
    (``first_word, words, reference``: the factors, with a document that
    holds each).  All is judged on the texts as given, not on what is left.
    Words are runs of anything but ASCII white space, compared unchanged.
    Null texts have no words.  Rows that repeat an id do not count as earlier
    than each other; rows with a null id are returned whole and are no
    reference.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null and text is not null")
    rows = "key long, doc long, earlier long"

    anchors = known.mapInArrow(lambda batches: _anchor_rows(batches, window), rows)
    group = Window.partitionBy("key", "earlier")
    per_doc = (anchors.withColumn("holders", F.count("*").over(group)).where("holders > 1 or earlier is not null")
               .groupBy("doc").agg(F.collect_list("key").alias("anchors")))
    # Both joins take the texts by one shuffle, so neither may filter them.
    windows = (texts.join(per_doc, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "anchors")
               .mapInArrow(lambda batches: _window_rows(batches, window), rows))
    hits = (windows.withColumn("reference", F.coalesce("earlier", F.min("doc").over(group))).where("reference < doc")
            .groupBy("doc").agg(F.collect_list(F.struct("key", "reference")).alias("hits")))
    return (texts.join(hits, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "hits")
            .mapInArrow(lambda batches: _parse(batches, window),
                        "doc_id long, n_words long, n_removed long, kept_text string, "
                        "spans array<struct<first_word: long, words: long, reference: long>>"))
