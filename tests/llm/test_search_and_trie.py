"""Lexical search, the conversation trie and byte-level de-duplication against
brute force.  All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricewell.llm import lexical_search, prefix_trie, suffix_dedup

WORDS = ["the", "The", "of", "état", "x9", "naïve", "ZÜRICH", "a-b", "rare", "漢字", "\x00", "w_1"]


def texts(seed, count):
    rng = random.Random(seed)
    found = [" ".join(rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=rng.randint(0, 60))) for _ in range(count)]
    return [*found, None, "", " \t", found[0], "the " * 5000, found[1] + "!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts(1, 90))]
    return spark.createDataFrame(rows, "doc_id long, text string, term string").repartition(4).cache()


def test_best_documents_are_those_of_a_full_scan(spark, docs):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    held = {i: Counter(terms(t)) for i, t, _ in docs.collect()}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(sum(c.values()) for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    asked = list(enumerate(texts(2, 12))) + [(90, "nowhere")]
    want = []
    for item, text in asked:
        scores = []
        for i, counts in held.items():
            m = 75 + 25 * sum(counts.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            scores += [(-score, i)] if score else []
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7], 1)]
    queries = spark.createDataFrame([*asked, asked[0], (None, "the")], "item_id long, text string")
    for block_words in (10**6, 50):
        found = lexical_search.search(lexical_search.build_index(docs, block_words), queries, 7)
        assert sorted(map(tuple, found.collect())) == want
    none = lexical_search.build_index(docs.limit(0))
    assert lexical_search.search(none, queries).count() == 0


def test_repeated_bytes_are_removed_as_by_brute_force(docs):
    rows = [(i, (t or "").encode()) for i, t, _ in sorted(docs.collect())]
    first, want = {}, {}
    for i, data in rows:
        for at in range(len(data) - 19):
            first.setdefault(data[at : at + 20], i)
    for i, data in rows:
        gone = {at + k for at in range(len(data) - 19) if first[data[at : at + 20]] < i for k in range(20)}
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    for most_bytes in (suffix_dedup.MOST_BYTES, 100):
        found = suffix_dedup.remove_repeated_bytes(docs, 20, most_bytes).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in found} == want and len(found) == len(rows)
        sizes = {i: len(data) for i, data in rows}
        assert all(sum(e - s for s, e in r["spans"]) == sizes[r["doc_id"]] - len(r["kept"]) for r in found)
    assert suffix_dedup.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_pieces_of_a_long_text_do_not_depend_on_slices(monkeypatch):
    raw = np.frombuffer(random.Random(3).randbytes(5000), np.uint8)
    strings = lambda: sorted((s + i) for _, start, n, _ in [suffix_dedup.cut_pieces(raw, 50)]
                             for s, k in zip(start.tolist(), n.tolist(), strict=True) for i in range(k))
    assert strings() == list(range(4951))
    monkeypatch.setattr(suffix_dedup, "_SLICE", 700)
    assert strings() == list(range(4951))


def test_trie_totals_are_those_of_a_recursive_count(spark):
    rng = random.Random(5)
    turns = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["hé", "no", None, "ok"]), "clash")
             for c in range(80) for t in range(rng.randint(1, 5))]
    turns += [(90, t, "user", f"step {t}", None) for t in range(300)] + [(91, 1, "user", "twice", None)] * 2
    said = defaultdict(list)
    for c, t, role, text, _ in turns:
        said[c].append((t or 0, role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in said.items()} | {95: (), 96: ()}
    members, children = defaultdict(list), defaultdict(list)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
    leaves, saved, want = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = sum(saved[k] for k in below) + (len(node) and (len(own) - 1) * len(node[-1][1].encode()))
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        want.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]].append(node)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string")
    silent = spark.createDataFrame([(95,), (96,), (90,)], "conv_id long")
    for shard_turns in (prefix_trie.SHARD_TURNS, 20):
        found = prefix_trie.prefix_trie(table, silent, shard_turns).collect()
        assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_a_queue_that_spills_returns_every_message():
    queue, rng = prefix_trie.SpillingQueue(5), random.Random(6)
    sent = [((rng.randint(0, 9), b"n"), (i,)) for i in range(100)]
    for message in sent:
        queue.push(*message)
    assert queue.runs
    for key in sorted({k for k, _ in sent}):
        assert sorted(queue.take(key)) == sorted(v for k, v in sent if k == key)
    assert not queue.held and not queue.runs
