"""Ranked full-text search over an index whose documents are grouped by length.

Length enters a document's score only through its normaliser, so documents
with equal normalisers form a stratum.  In a stratum a term's share of the
score depends on its frequency alone:

* postings are stored by stratum, term and falling frequency;
* the share is computed once per frequency;
* a term's highest frequency bounds what it adds to any document of the
  stratum, so strata are visited by falling bound, and a query skips those
  that cannot reach its best documents so far.

Building shuffles the texts once; a search reads only the postings of its
terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricewell.llm.tables import materialize
from pricewell.llm.tokens import hash_words

# Words of text in one block of a stratum, postings a search task holds at a
# time, and query words searched for at once.
BLOCK_WORDS = 1_000_000
HELD_POSTINGS = 4_000_000
QUERY_WORDS = 100_000

_IN_TERM = np.zeros(256, bool)
for _first, _last in (b"09", b"AZ", b"az", (128, 255)):
    _IN_TERM[_first : _last + 1] = True


@dataclass(frozen=True)
class LexicalIndex:
    """Postings, and the number of documents with at least one term."""

    postings: DataFrame
    n_docs: int


def _term_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def term_hashes(text: str | None) -> np.ndarray:
    """A hash for each term: runs of letters and digits (any character beyond
    ASCII counts as a letter), with only A-Z lower-cased."""
    return hash_words((text or "").encode().lower(), _term_bounds)


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([len(_term_bounds((t.as_py() or "").encode())[0]) for t in batch.column("text")], np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = _lengths(batch)
        yield pa.RecordBatch.from_pydict({"docs": [int((n > 0).sum())], "terms": [int(n.sum())]})


def _assign(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        m = [75 + 25 * n * n_docs // n_terms for n in _lengths(batch).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(m, pa.int64()), *batch.columns], ["m", "doc_id", "text"])


def _post(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Index documents that come by rising ``m``, a block at a time."""
    ids, terms, times, words, number, stratum = [], [], [], 0, 0, None
    for batch in batches:
        for m, doc, text in zip(*(c for c in batch.columns), strict=True):
            if ids and (m != stratum or words >= block_words):
                yield _block(stratum.as_py(), number, ids, terms, times)
                ids, terms, times, words, number = [], [], [], 0, number + 1
            found = term_hashes(text.as_py())
            stratum, words = m, words + len(found)
            distinct, count = np.unique(found, return_counts=True)
            ids.append(doc.as_py())
            terms.append(distinct)
            times.append(count)
    if ids:
        yield _block(stratum.as_py(), number, ids, terms, times)


def _block(m: int, number: int, ids: list, terms: list, times: list) -> pa.RecordBatch:
    doc = np.repeat(np.array(ids, np.int64), [len(t) for t in terms])
    term, tf = np.concatenate(terms), np.concatenate(times).astype(np.int64)
    order = np.lexsort((-tf, term))
    term = term[order]
    start = np.flatnonzero(np.r_[True, term[1:] != term[:-1]][: len(term)])
    at = pa.array(np.r_[start, len(term)], pa.int32())
    same = lambda value: pa.array(np.full(len(start), value), pa.int64())
    return pa.RecordBatch.from_arrays(
        [same(m), same(ids[0]), same(number), pa.array(term[start].view(np.int64)),
         pa.array(np.diff(np.r_[start, len(term)])), pa.ListArray.from_arrays(at, pa.array(tf[order])),
         pa.ListArray.from_arrays(at, pa.array(doc[order]))],
        ["m", "first_doc", "number", "term", "holders", "tf", "docs"])


def build_index(docs: DataFrame, block_words: int = BLOCK_WORDS) -> LexicalIndex:
    """Index the whole texts of ``doc_id, text`` rows.

    Documents without terms (null and empty texts among them) are in no list;
    rows with a null ``doc_id`` are left out.  Rows that repeat an id are
    documents of their own.  Documents are dealt out by ranges of a hash of the
    normaliser, then the id: long documents are spread, and a length that very
    many documents share is split.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null and text is not null")
    sums = texts.select("text").mapInArrow(_count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = (n or 0 for n in sums)
    placed = texts.mapInArrow(lambda batches: _assign(batches, n_docs, max(n_terms, 1)), "m long, doc_id long, text string")
    postings = (placed.repartitionByRange(F.xxhash64("m"), "doc_id").sortWithinPartitions("m", "doc_id").mapInArrow(
        lambda batches: _post(batches, block_words),
        "m long, first_doc long, number long, term long, holders long, tf array<long>, docs array<long>"))
    return LexicalIndex(materialize(postings, "postings"), n_docs)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(term_hashes(t.as_py()), return_counts=True) for t in batch.column("text")]
        yield pa.RecordBatch.from_pydict({
            "item_id": np.repeat(batch.column("item_id").to_numpy(), [len(t) for t, _ in found]),
            "term": np.concatenate([*(t for t, _ in found), np.zeros(0, np.uint64)]).view(np.int64),
            "times": np.concatenate([*(n for _, n in found), np.zeros(0, np.int64)])})


class _Queries:
    """The terms of a block of queries, by query, with their weights."""

    def __init__(self, rows: list):
        item, term, weight = (np.array([r[i] for r in rows], np.int64) for i in range(3))
        order = np.argsort(item, kind="stable")
        self.items, self.start = np.unique(item[order], return_index=True)
        self.terms, self.term_of = np.unique(term[order], return_inverse=True)
        self.weight = weight[order]
        self.end = np.r_[self.start[1:], len(order)]


class _Block:
    """A block's postings for the terms searched for."""

    def __init__(self, m: int, rows: list, queries: _Queries):
        term = np.searchsorted(queries.terms, np.array([r[0] for r in rows], np.int64))
        sizes = np.array([len(r[1]) for r in rows])
        kinds, kind = np.unique(np.concatenate([r[1] for r in rows]), return_inverse=True)
        impacts = 1_000_000_000 * kinds // (1000 * kinds + 12 * m)
        self.docs, self.doc = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
        self.impact = impacts[kind]
        self.at = np.zeros((2, len(queries.terms)), np.int64)
        self.at[1, term] = np.cumsum(sizes)
        self.at[0, term] = self.at[1, term] - sizes
        most = np.zeros(len(queries.terms), np.int64)
        most[term] = self.impact[self.at[0, term]]
        self.bounds = np.add.reduceat(most[queries.term_of] * queries.weight, queries.start)

    def scores(self, queries: _Queries, item: int) -> np.ndarray:
        total = np.zeros(len(self.docs), np.int64)
        own = slice(queries.start[item], queries.end[item])
        for term, weight in zip(queries.term_of[own], queries.weight[own], strict=True):
            part = slice(*self.at[:, term])
            total[self.doc[part]] += weight * self.impact[part]
        return total


def _visit(blocks: list[_Block], queries: _Queries, best: list, top: int) -> None:
    """Take each query's best documents of ``blocks`` into ``best``."""
    bounds = np.array([b.bounds for b in blocks])
    for item in range(len(queries.items)):
        for i in np.argsort(-bounds[:, item], kind="stable"):
            scores, docs = best[item]
            least = scores[-1] if len(scores) == top else 1
            if bounds[i, item] < least:
                break
            found = blocks[i].scores(queries, item)
            chosen = np.flatnonzero(found >= least)
            scores, docs = np.r_[scores, found[chosen]], np.r_[docs, blocks[i].docs[chosen]]
            order = np.lexsort((docs, -scores))[:top]
            best[item] = scores[order], docs[order]


def _rank(batches: Iterator[pa.RecordBatch], queries: _Queries, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among this task's blocks."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]
    blocks, held = [], 0
    rows = ((key, (term, tf.values.to_numpy(), docs.values.to_numpy())) for batch in batches for *key, term, tf, docs in zip(
        *(batch.column(i).to_pylist() for i in range(4)), batch.column("tf"), batch.column("docs"), strict=True))
    for (m, *_), of_block in groupby(rows, lambda row: row[0]):
        blocks.append(_Block(m, [row for _, row in of_block], queries))
        held += len(blocks[-1].doc)
        if held >= HELD_POSTINGS:
            _visit(blocks, queries, best, top)
            blocks, held = [], 0
    if blocks:
        _visit(blocks, queries, best, top)
    yield pa.RecordBatch.from_pydict({
        "item_id": np.repeat(queries.items, [len(d) for _, d in best]),
        "doc_id": np.concatenate([d for _, d in best]), "score": np.concatenate([s for s, _ in best])})


def search(index: LexicalIndex, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents of each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id, text``.  Rows that are equal count once; other
    rows with the same id are one query.  Queries that share no term with any
    document have no rows; neither has a null id.  Equal scores rank by
    ``doc_id``.  Queries are searched in blocks of about ``QUERY_WORDS`` words,
    so what is sent to the tasks does not grow with their number.
    """
    spark = queries.sparkSession
    asked = materialize(
        queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .where("item_id is not null").distinct().mapInArrow(_query_terms, "item_id long, term long, times long")
        .groupBy("item_id", "term").agg(F.sum("times").alias("times")), "queries")
    parts = max(1, math.ceil(asked.count() / QUERY_WORDS))
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for part in range(parts):
        terms = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        held = index.postings.join(F.broadcast(terms.select("term").distinct()), "term")
        weight = F.floor(1000 * F.log((2.0 * index.n_docs + 2) / (2 * F.sum("holders") + 1)))
        weights = held.groupBy("term").agg(weight.cast("long").alias("weight"))
        rows = terms.join(weights, "term").select("item_id", "term", F.col("weight") * F.col("times")).collect()
        if rows:
            block = _Queries(rows)
            found.append(
                held.select("m", "first_doc", "number", "term", "tf", "docs").repartition("m", "first_doc", "number")
                .sortWithinPartitions("m", "first_doc", "number")
                .mapInArrow(lambda batches, block=block: _rank(batches, block, top), "item_id long, doc_id long, score long"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
