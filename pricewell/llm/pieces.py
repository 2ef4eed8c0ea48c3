"""Encode texts to the pieces of a SentencePiece vocabulary, and back.

A text is cut into the sequence of pieces with the highest sum of log scores
(unigram Viterbi).  Pieces are found by a double-array trie over UTF-8 bytes;
bytes that no piece covers fall back to byte pieces.  A space is the marker
``▁`` at the start of a piece, and one is put before the text, so decoding
gives back exactly the text.  No piece of such a vocabulary goes on past the
end of a word, so each distinct word of a batch is cut once, all at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count as count_up

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MARKER = "▁"
_UNIT = re.compile(rb" +[^ ]*")
_CHUNK_BYTES = 12_000_000
_BLOCK_CELLS = 400_000
_LONG = 256  # bytes from which a word is cut by itself


@dataclass
class Pieces:
    """A vocabulary: the bytes and score of each id (``b""`` for control
    pieces), ids of the 256 byte pieces, and the double-array trie.  State
    ``s`` goes to ``base[s] + byte`` if ``check`` there is ``s``; ``piece`` is
    the id of the piece that ends in a state, or -1."""

    values: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a ``.model`` file.  Scores of a unigram vocabulary are used as they
    are.  A BPE vocabulary has merge ranks instead (whole numbers: -1, -2, ...); a
    piece of rank ``r`` then counts as log(1 / (r + 1)), as frequencies fall
    with rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if not all(model.is_byte(i) for i in model.piece_to_id([f"<0x{b:02X}>" for b in range(256)])):
        raise ValueError("the vocabulary has no byte pieces")
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    texts = {i: model.id_to_piece(i) for i in plain}
    if any(_MARKER in t.lstrip(_MARKER) for t in texts.values()):
        raise ValueError("the vocabulary has pieces that go on past a word")
    scores = np.array([model.get_score(i) for i in ids], np.float64)
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log1p(-scores)
    return build_pieces({i: (t.replace(_MARKER, " ").encode(), scores[i]) for i, t in texts.items()},
                        model.piece_to_id([f"<0x{b:02X}>" for b in range(256)]), len(ids))


def build_pieces(plain: dict[int, tuple[bytes, float]], byte_ids: list[int], size: int) -> Pieces:
    """A vocabulary from ``id: (bytes, log score)`` with spaces as markers."""
    values, scores = [b""] * size, np.full(size, min(s for _, s in plain.values()) - 10.0)
    for b, i in enumerate(byte_ids):
        values[i] = bytes([b])
    tree: dict = {}
    for i, (value, score) in plain.items():
        values[i], scores[i] = value, score
        node = tree
        for b in value:
            node = node.setdefault(b, {})
        node[-1] = i
    return Pieces(values, scores, np.array(byte_ids), *_double_array(tree))


def _double_array(tree: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the nodes of a nested dict, each at the first base where all of
    its bytes find a free slot."""
    size = 1 << 20
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    first, todo = 1, deque([(0, tree)])
    while todo:
        state, node = todo.popleft()
        piece[state] = node.get(-1, -1)
        labels = sorted(b for b in node if b >= 0)
        if not labels:
            continue
        first = used.index(0, first)
        at = max(1, first - labels[0])
        while any(used[at + b] for b in labels):
            at = max(at + 1, used.index(0, at + 1 + labels[0]) - labels[0])
        base[state] = at
        if at + 512 > size:
            size *= 2
            used.extend(bytes(size - len(used)))
            base, check, piece = (np.concatenate((x, np.full(size - len(x), v, np.int32)))
                                  for x, v in ((base, 0), (check, -1), (piece, -1)))
        for b in labels:
            used[at + b] = 1
            check[at + b] = state
            todo.append((at + b, node[b]))
    end = max(len(used.rstrip(b"\0")), int(base.max()) + 1) + 256
    return base[:end], check[:end], piece[:end]


def cut_words(words: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each word: all ids one after the other, and how many
    each word has.  Words of like length are cut together, in blocks; long
    ones, such as texts in a script without spaces, each by itself."""
    size = np.array([len(w) for w in words], np.int64)
    order = np.argsort(-size, kind="stable")
    count, steps, at = np.zeros(len(words), np.int64), [], int(np.count_nonzero(size >= _LONG))
    alone = {int(i): _cut_long(words[i], pieces) for i in order[:at]}
    for i, found in alone.items():
        count[i] = len(found)
    while at < len(order) and size[order[at]]:
        block = order[at : at + max(1, _BLOCK_CELLS // (int(size[order[at]]) + 1))]
        block = block[size[block] > 0]
        at += len(block)
        last, back = _best_ends([words[i] for i in block], size[block], pieces)
        left, live = size[block], np.arange(len(block))
        while len(live):
            steps.append((block[live], count[block[live]], last[left[live], live]))
            count[block[live]] += 1
            left[live] -= back[left[live], live]
            live = live[left[live] > 0]
    ids, end = np.zeros(int(count.sum()), np.int32), np.cumsum(count)
    for word, after, found in steps:
        ids[end[word] - 1 - after] = found
    for i, found in alone.items():
        ids[end[i] - len(found) : end[i]] = found
    return ids, count


def _cut_long(word: bytes, pieces: Pieces) -> list[int]:
    """Best pieces of one word.  The trie is followed from all positions at once,
    then the pieces found are tried in the order of their ends."""
    text = np.frombuffer(word, np.uint8).astype(np.int32)
    start, state = np.arange(len(text)), np.zeros(len(text), np.int32)
    byte_ids = pieces.byte_ids[text]
    found, size = [(start, start + 1, byte_ids)], 0
    while len(start):
        slot = pieces.base[state] + text[start + size]
        fits = pieces.check[slot] == state
        start, state, size = start[fits], slot[fits], size + 1
        piece = pieces.piece[state]
        ends = piece >= 0
        found.append((start[ends], start[ends] + size, piece[ends]))
        inside = start + size < len(text)
        start, state = start[inside], state[inside]
    start, end, piece = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((start, end))
    start, end, piece = start[order], end[order], piece[order]
    best, last = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
    starts = start.tolist()
    for i, (a, b, score) in enumerate(zip(starts, end.tolist(), pieces.scores[piece].tolist(), strict=True)):
        if best[a] + score > best[b]:
            best[b], last[b] = best[a] + score, i
    cut, at = [], len(text)
    while at:
        cut.append(last[at])
        at = starts[last[at]]
    return piece[cut[::-1]].tolist()


def _best_ends(words: list[bytes], size: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over words sorted from long to short: for each byte position
    and word, the last piece of the best cut up to there, and its length."""
    width, number = int(size[0]), len(words)
    text = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(number, width).T.astype(np.int32)
    best = np.full((width + 1, number), -np.inf, np.float32)
    last, back = np.zeros(best.shape, np.int32), np.ones(best.shape, np.int32)
    best[0] = 0
    byte_score = np.float32(pieces.scores[pieces.byte_ids[0]])
    scores, byte_ids = pieces.scores.astype(np.float32), pieces.byte_ids.astype(np.int32)
    longer = np.searchsorted(-size, -np.arange(width), side="left")  # words of more than i bytes
    for i in range(width):
        live = longer[i]
        here = best[i, :live]
        by_byte = here + byte_score
        better = np.flatnonzero(by_byte > best[i + 1, :live])
        best[i + 1, better], last[i + 1, better], back[i + 1, better] = by_byte[better], byte_ids[text[i, better]], 1
        run, state = np.arange(live), np.zeros(live, np.int32)
        for end in range(i, width):
            if end > i:
                short = np.searchsorted(run, longer[end])
                run, state = run[:short], state[:short]
            slot = pieces.base[state] + text[end, run]
            fits = np.flatnonzero(pieces.check[slot] == state)
            if not len(fits):
                break
            run, state = run[fits], slot[fits]
            found = pieces.piece[state]
            ends = np.flatnonzero(found >= 0)
            word, found = run[ends], found[ends]
            total = here[word] + scores[found]
            better = np.flatnonzero(total > best[end + 1, word])
            word = word[better]
            best[end + 1, word], last[end + 1, word], back[end + 1, word] = total[better], found[better], end + 1 - i
    return last, back


def _units(data: bytes) -> list[bytes]:
    """Words with the spaces before them, of which a single one is left out."""
    if not data:
        return []
    if data.startswith(b" ") or data.endswith(b" ") or b"  " in data:
        return [u[1:] if u[1:2] != b" " and len(u) > 1 else u for u in _UNIT.findall(b" " + data)]
    return data.split(b" ")


def encode(texts: list[str | None], pieces: Pieces) -> list[np.ndarray]:
    """Piece ids of each text.  A null or empty text has none."""
    index: dict[bytes, int] = defaultdict(count_up().__next__)
    units = []
    for text in texts:
        found = _units((text or "").encode())
        units.append(np.fromiter(map(index.__getitem__, found), np.int64, len(found)))
    ids, count = cut_words([u if u.startswith(b" ") else b" " + u for u in index], pieces)
    start = np.cumsum(count) - count
    out = []
    for unit in units:
        size = count[unit]
        shift = np.repeat(start[unit] - (np.cumsum(size) - size), size)
        out.append(ids[shift + np.arange(len(shift))])
    return out


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of a sequence of ids.  Control pieces have no text; bytes that
    do not form UTF-8 become replacement characters."""
    values = pieces.values
    return b"".join([values[i] for i in ids.tolist()])[1:].decode(errors="replace")


def _encode_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        while at < len(batch):
            texts, size, start = [], 0, at
            while at < len(batch) and (not texts or size < _CHUNK_BYTES):
                texts.append(batch.column(1)[at].as_py())
                size += len(texts[-1] or "")
                at += 1
            found = encode(texts, pieces)
            exact = [decode(f, pieces) == (t or "") for f, t in zip(found, texts, strict=True)]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, at - start),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))), pa.array(exact)],
                ["doc_id", "pieces", "exact"])


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, pieces, exact`` for every row of ``doc_id, text``: the piece
    ids of the whole text, and whether decoding them gives the text back.  A
    null text counts as empty and has no pieces."""
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        lambda batches: _encode_batches(batches, pieces), "doc_id long, pieces array<int>, exact boolean")
