"""Remove byte strings that a document shares with an earlier one, by suffix
sorting.

A suffix array of a whole corpus fits no machine, so strings that may be equal
are first brought together, then sorted:

1. Every string of ``length`` bytes has an anchor, its smallest 16-byte part
   by hash.  Equal strings have equal anchors; neighbours mostly share one and
   form a piece.
2. Equal pieces are found by hash.  Different pieces with one anchor may still
   share strings: one copy of each is dealt out by anchor.
3. Each task builds the Burrows-Wheeler transform of its pieces.  Extending
   strings backwards, breadth first, finds where neighbouring suffixes differ,
   by rising length of what they share, and stops at ``length``: suffixes not
   told apart by then share at least that much.

If one anchor has more pieces than a transform holds, their strings are
compared by hash, in groups that only keep the smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricewell.llm.tokens import ByteHashes

LENGTH = 50
_ANCHOR = 16
_SLICE = 1 << 20  # strings of a text taken at a time
_INDEX_BITS = 21  # of a position in a transform
BLOCK_BYTES = 1 << 18  # of pieces that a transform collects
MOST_BYTES = 1 << 20  # of one anchor's pieces in a transform
_END = 255  # ends a piece; no UTF-8 text has this byte


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def cut_pieces(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``anchor, start, strings, hash`` of each piece: ``strings`` neighbouring
    strings of ``length`` bytes from ``start`` on, which share an anchor."""
    size = max(min(_ANCHOR, length), length - 61)  # a piece's strings fit the bits of a long
    found = []
    for base in range(0, max(len(raw) - length, 0) + 1, _SLICE):
        part = raw[base : base + _SLICE + length - 1]
        if len(part) < length:
            continue
        hashes = ByteHashes(part)
        grams = hashes.of(np.arange(len(part) - size + 1), size)
        place = np.uint64((1 << _INDEX_BITS) - 1)
        least = _sliding_min((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - size + 1)
        start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        strings = np.diff(np.r_[start, len(least)])
        found.append((grams[(least[start] & place).astype(np.int64)], start + base, strings,
                      hashes.of(start, strings + length - 1)))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts better than a shuffle does."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = [text.as_buffer() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([codec.compress(t, asbytes=True) if t else None for t in texts], pa.binary()),
             pa.array([len(t or b"") for t in texts], pa.int64())], ["doc_id", "packed", "n_bytes"])


def _unpack(packed: pa.Scalar, size: pa.Scalar) -> np.ndarray:
    size = size.as_py()
    return np.frombuffer(pa.Codec("zstd").decompress(packed.as_buffer(), size) if size else b"", np.uint8)


def _joined(parts: list, kind: type) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, kind)])


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``anchor, piece, doc, apart`` of all pieces.  A piece that a smaller
    document of the batch holds too is a repeat already and is set apart."""
    for batch in batches:
        found = []
        for text in batch.column(1):
            anchor, _, _, piece = cut_pieces(_bytes(text), length)
            own = np.sort(np.unique(piece, return_index=True)[1])
            found.append((anchor[own], piece[own]))
        anchor, piece = (_joined(c, np.uint64) for c in (zip(*found, strict=True) if found else [[]] * 2))
        doc = np.repeat(batch.column(0).to_numpy(), [len(p) for _, p in found])
        order = np.lexsort((doc, piece))
        start = np.flatnonzero(np.r_[True, piece[order][1:] != piece[order][:-1]][: len(order)])
        least = np.empty_like(doc)
        least[order] = np.repeat(doc[order][start], np.diff(np.r_[start, len(order)]))
        # Zero bytes make the shuffle smaller; a few unequal anchors may meet.
        anchor = np.where(least == doc, anchor & ~np.uint64(0xFFFF), 0)
        yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "piece": piece.view(np.int64), "doc": doc,
                                          "apart": pa.array(doc, mask=least == doc)})


def _piece_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``anchor, doc, text`` of the pieces asked for."""
    for batch in batches:
        rows = []
        for doc, packed, size, asked in zip(*batch.columns, strict=True):
            if not asked.is_valid or not len(asked.values):
                continue
            raw, doc = _unpack(packed, size), doc.as_py()
            anchor, start, strings, piece = (c.view(np.int64) for c in cut_pieces(raw, length))
            own = np.flatnonzero(np.isin(piece, asked.values.to_numpy()))
            own = own[np.unique(piece[own], return_index=True)[1]]
            rows += [(a & ~0xFFFF, doc, raw[s : s + n + length - 1].tobytes())
                     for a, s, n in zip(*(c[own].tolist() for c in (anchor, start, strings)), strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["anchor", "doc", "text"])


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` bytes from there on.

    Ranks of ever longer prefixes are packed with the position into one
    number, which sorts faster than an index does."""
    bits, place = np.uint64(_INDEX_BITS), np.arange(len(text), dtype=np.uint64)
    padded = np.r_[text, np.full(5, _END, np.uint8)].astype(np.uint64)
    packed = np.zeros(len(text), np.uint64)
    for i in range(5):
        packed = packed << np.uint64(8) | padded[i : i + len(text)]
    packed = packed << bits | place
    known = 5
    while True:
        packed.sort()
        order = (packed & np.uint64((1 << _INDEX_BITS) - 1)).astype(np.int64)
        if known >= depth:
            return order
        packed >>= bits
        rank = np.zeros(len(text) + known, np.uint64)
        rank[order[1:]] = np.cumsum(packed[1:] != packed[:-1], dtype=np.uint64)
        packed = (rank[: len(text)] << bits | rank[known:]) << bits | place
        known *= 2


def split_suffixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares less than ``length``
    bytes with the one before it.

    ``text`` ends with the end mark.  An interval holds the suffixes that start
    with one string.  Its backward extensions are the intervals of the strings
    one byte longer; the end of one shows a place where suffixes differ.  An
    extension whose end is known already shows nothing new and is dropped."""
    n, before = len(text), text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    target, last, following = np.empty(n, np.int64), np.full(n, -1), np.full(n, n)
    target[by_byte] = np.arange(n)
    same = before[by_byte][1:] == before[by_byte][:-1]
    last[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    differs = np.zeros(n + 1, bool)
    differs[[0, n]] = True
    marks = np.searchsorted(before[by_byte], _END)  # intervals from here on hold end marks
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        first = at[last[at] < np.repeat(low, size)]
        final = at[following[at] >= np.repeat(high, size)]
        low, high = np.sort(target[first]), np.sort(target[final]) + 1
        new = ~differs[high] & (low < marks)
        low, high = low[new], high[new]
        if not len(low):
            break
        differs[high] = True
    return differs[:n]


def find_repeats(pieces: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """For each piece, the bits of its strings that occur in a piece of a
    smaller document."""
    text = np.frombuffer(bytes([_END]).join([*pieces, b""]), np.uint8)
    size = np.array([len(p) + 1 for p in pieces])
    start, strings = np.cumsum(size) - size, size - length
    order = sort_suffixes(text, length)
    differs = split_suffixes(text, order, length)
    piece = np.repeat(np.arange(len(pieces)), size)[order]
    offset = order - start[piece]
    whole = np.flatnonzero(offset < strings[piece])
    group, piece, offset = np.cumsum(differs)[whole], piece[whole], offset[whole]
    new = np.r_[True, group[1:] != group[:-1]]
    least = np.minimum.reduceat(docs[piece], np.flatnonzero(new))[np.cumsum(new) - 1]
    repeat = least < docs[piece]
    bits = np.zeros((len(pieces), strings.max()), np.int64)
    bits[piece[repeat], offset[repeat]] = 1
    return bits @ (1 << np.arange(bits.shape[1]))


def _hits(doc: np.ndarray, piece: np.ndarray, bits: np.ndarray, string: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(piece.view(np.int64)), pa.array(bits),
         pa.nulls(len(doc), pa.int64()) if string is None else pa.array(string.view(np.int64))], ["doc", "piece", "bits", "string"])


def _compare(held: list[tuple], length: int, singly: bool = False) -> pa.RecordBatch:
    """Find the repeats among pieces, or give each string with its hash, to be
    compared later."""
    doc, pieces = np.array([d for d, _ in held], np.int64), [p for _, p in held]
    size = np.array([len(p) for p in pieces])
    start, hashes = np.cumsum(size) - size, ByteHashes(np.frombuffer(b"".join(pieces), np.uint8))
    piece = hashes.of(start, size)
    if singly:
        strings = size - length + 1
        row = np.repeat(np.arange(len(held)), strings)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        return _hits(doc[row], piece[row], 1 << offset, hashes.of(start[row] + offset, length))
    bits = find_repeats(pieces, doc, length)
    return _hits(doc[bits != 0], piece[bits != 0], bits[bits != 0])


def _match(batches: Iterator[pa.RecordBatch], length: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Bits of repeated strings by ``doc, piece``.  Rows come by ``anchor``;
    whole anchors are compared together."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    held, size = [], 0
    for _, of_anchor in groupby(rows, itemgetter(0)):
        own, own_size, split = [], 0, False
        for _, doc, text in of_anchor:
            own.append((doc, text))
            own_size += len(text) + 1
            if own_size > most_bytes:
                yield _compare(own, length, singly=True)
                own, own_size, split = [], 0, True
        if split and own:
            yield _compare(own, length, singly=True)
            own, own_size = [], 0
        if held and size + own_size > BLOCK_BYTES:
            yield _compare(held, length)
            held, size = [], 0
        held, size = held + own, size + own_size
    if held:
        yield _compare(held, length)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Take the repeated strings out of the texts."""
    for batch in batches:
        kept, spans = [], []
        for packed, size, repeats, hits in zip(*batch.columns[1:], strict=True):
            raw = _unpack(packed, size)
            pieces = [repeats.values.to_numpy()] if repeats.is_valid else []
            bits = [np.full(len(pieces[0]), -1)] if pieces else []
            if hits.is_valid:
                pieces.append(hits.values.field("piece").to_numpy())
                bits.append(hits.values.field("bits").to_numpy())
            found, bits = _joined(pieces, np.int64), _joined(bits, np.int64)
            if not len(found):
                kept.append(raw.tobytes())
                spans.append([])
                continue
            order = np.argsort(found)
            _, start, strings, piece = cut_pieces(raw, length)
            at = order[np.minimum(np.searchsorted(found, piece.view(np.int64), sorter=order), len(order) - 1)]
            own = np.flatnonzero(found[at] == piece.view(np.int64))
            place = np.arange(62)
            row, offset = np.nonzero((bits[at[own], None] >> place & 1) * (place < strings[own, None]))
            first = start[own][row] + offset
            change = np.bincount(first, minlength=len(raw) + 1) - np.bincount(first + length, minlength=len(raw) + 1)
            gone = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False))
            kept.append(raw[~gone[:-1]].tobytes())
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, span)], ["doc_id", "kept", "spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id, text``; texts are taken as UTF-8, whole, and judged
    as given, not by what is left of them.  Returns for every row ``doc_id``,
    ``kept`` (the remaining bytes; a cut may split a character) and ``spans``
    (``start, end`` of each run of removed bytes).  Null texts count as empty.
    Rows that repeat an id do not count as earlier than each other; rows with
    a null id are returned whole and are no reference.  Strings are recognised
    by 64-bit hashes where whole pieces are equal.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null and text is not null")

    anchors = known.mapInArrow(lambda batches: _anchor_rows(batches, length), "anchor long, piece long, doc long, apart long")
    alike = Window.partitionBy("anchor", "apart")
    ruled = anchors.select(
        "doc", "piece", (F.col("apart").isNotNull() | (F.min("doc").over(Window.partitionBy("anchor", "apart", "piece")) < F.col("doc"))).alias("repeat"),
        ((F.min("piece").over(alike) < F.max("piece").over(alike)) & (F.min("doc").over(alike) < F.max("doc").over(alike))).alias("shares"))
    per_doc = ruled.where("repeat or shares").repartition("doc").groupBy("doc").agg(
        F.collect_list(F.when(F.col("repeat"), F.col("piece"))).alias("repeats"),
        F.collect_list(F.when(~F.col("repeat"), F.col("piece"))).alias("asked"))
    # Both uses take the texts by one shuffle, so neither may filter them before.
    judged = (texts.mapInArrow(_pack, "doc_id long, packed binary, n_bytes long")
              .join(per_doc, F.col("doc_id") == F.col("doc"), "left").drop("doc"))
    pieces = judged.select("doc_id", "packed", "n_bytes", "asked").mapInArrow(
        lambda batches: _piece_rows(batches, length), "anchor long, doc long, text binary")
    matches = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _match(batches, length, most_bytes), "doc long, piece long, bits long, string long")
    # Strings compared one by one are repeats if a smaller document has them.
    alike = Window.partitionBy("string", F.when(F.col("string").isNull(), F.col("doc")))
    hits = (matches.withColumn("least", F.min("doc").over(alike)).where("string is null or least < doc")
            .groupBy("doc", "piece").agg(F.bit_or("bits").alias("bits"))
            .groupBy("doc").agg(F.collect_list(F.struct("piece", "bits")).alias("hits")))
    return (judged.join(hits, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "packed", "n_bytes", "repeats", "hits")
            .mapInArrow(lambda batches: _cut(batches, length), "doc_id long, kept binary, spans array<struct<start: long, end: long>>"))
