"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, URLs and vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewell.llm import (embedding_dedup, exact_dedup, language_model, mixing, ngram_join, pieces, quality,
                           substring_dedup, toxicity, url_filter)
from pricewell.llm.components import connected_components
from pricewell.llm.tables import join_groups, materialize

DOCS = "doc_id long, text string, source string, component_id string"
WORDS = [f"w{i}" for i in range(400)]


def corpus():
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    for i in range(60):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3].upper(), texts[5], "x " + texts[7] + " y", "word " * 40, None, "", " \t\n", "one"]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[5], (5, "another text with the id of row five", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"))
    assert dict(found.collect()) == roots({n for e in links for n in e}, links)


def test_similar_documents_are_linked_as_by_brute_force(docs, none):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    rows = [(r[0], grams(r[1])) for r in corpus()]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(rows, 2) if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    root = roots({r[0] for r in rows}, links)
    found = ngram_join.similarity_components(docs, 3, 85).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(g), root[i]) for i, g in rows)
    assert ngram_join.similarity_components(none).count() == 0


def test_one_of_equal_texts_stays_and_later_batches_are_held_against_the_index(spark, docs, none, scratch_dir):
    index = exact_dedup.open_index(spark, os.path.join(scratch_dir, "index"), 200_000_000)
    assert exact_dedup.judge_rows(exact_dedup.add_batch(none, index)).count() == 0
    judged = exact_dedup.judge_rows(exact_dedup.add_batch(docs, index)).collect()
    groups = {}
    for i, text, *_ in corpus():
        groups.setdefault((text or "").lower(), []).append(i)
    assert len(judged) == len(corpus()) and sum(r["kept"] for r in judged) == len(groups)
    assert Counter((r["keep_id"], r["group_size"]) for r in judged) == Counter(
        (max(g), len(g)) for g in groups.values() for _ in g)
    spark.sql(f"DROP TABLE {index}")
    again = exact_dedup.open_index(spark, os.path.join(scratch_dir, "index"))
    more = spark.createDataFrame([(900, "ONE"), (901, "a new text")], "doc_id long, text string")
    kept = exact_dedup.keep_new(more, again).collect()
    assert [r["doc_id"] for r in kept] == [901] and spark.table(again).count() == len(groups) + 1
    assert exact_dedup.index_buckets(spark, again) == exact_dedup.bucket_count(200_000_000) == 128


def test_filters_keep_all_columns_whatever_their_names(spark, scratch_dir):
    names = ["copy_id", "digest", "stay_id", "row", "rank", "whole", "own", "col", "id", "copies"]
    text = " ".join(WORDS[:50])
    rows = [(i, t, "s", *range(i, i + len(names))) for i, t in enumerate([text, text.upper(), text + " more", "other"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    index = exact_dedup.open_index(spark, os.path.join(scratch_dir, "index"))
    assert sorted(map(tuple, exact_dedup.keep_new(docs, index).collect())) == rows[1:]
    assert sorted(map(tuple, ngram_join.keep_representatives(docs).collect())) == [rows[0], rows[3]]
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    mixed = mixing.mix(docs, weights, 2.0)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == sorted(rows * 2)


def test_rows_of_large_and_small_groups_find_their_group(spark):
    rows = spark.range(30_000).selectExpr("if(id < 20000, 0, id) as g", "id")
    groups = rows.groupBy("g").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    found = join_groups(rows, groups, "g", "n")
    assert found.count() == 30_000 and found.where("least = g and n = if(g = 0, 20000, 1)").count() == 30_000


def test_mix_meets_targets_without_exceeding_the_cap(spark, docs, none):
    weights = spark.createDataFrame([("s0", 3), ("s1", 1), ("s2", 2), (None, 9)], "source string, weight int")
    sizes = mixing.document_sizes(docs)
    plan = {r["source"]: r for r in mixing.plan_mix(sizes, weights, 1.5).collect()}
    total = sum(len((r[1] or "").split()) for r in corpus())
    assert sum(p["target"] for p in plan.values()) == pytest.approx(1.5 * total)
    free = [p["target"] / w for s, w in (("s0", 3), ("s1", 1), ("s2", 2), (None, 9))
            if (p := plan[s])["target"] < 2 * p["source_size"] - 1e-6]
    assert free and max(free) == pytest.approx(min(free))
    taken = Counter()
    mixed = mixing.mix(docs, weights, 1.5)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
    assert all(abs(taken[s] - p["target"]) <= 120 for s, p in plan.items())
    assert mixing.mix(none, weights, 1.5).count() == 0


def test_rules_and_redirects_decide_urls(spark):
    rules = spark.createDataFrame([("good.org", "/", "allow"), ("good.org", "/bad/", "block"), ("evil.com", "/", "block")],
                                  "rule_host string, rule_path string, action string")
    pages = spark.createDataFrame(
        [(1, "http://www.GOOD.org/bad/x", None), (2, "https://good.org/?q", ""), (3, None, None), (4, "no url", None),
         (5, "http://alias.net/a", "<link rel='canonical' href='http://evil.com/a'>"),
         (6, "http://mirror.net/b", '<meta http-equiv="refresh" content="0; url=http://good.org/b">'),
         (7, "http://notgood.org/", None)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, url_filter.redirects(pages)).collect()}
    assert {i: r["verdict"] for i, r in found.items()} == {
        1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "allow"}
    assert found[1][1:4] == ("www.good.org", "/bad/x", "good.org/bad/") and found[3][1:4] == ("", "", None)


def test_links_are_resolved_against_their_page(spark):
    page = "http://Site.org/a/b/c.html?x=1"
    want = {"d/e": "http://site.org/a/b/d/e", "../up.html#f": "http://site.org/a/up.html#f", "../../../top": "http://site.org/top",
            "./": "http://site.org/a/b/", "/root/./x?y=/../z": "http://site.org/root/x?y=/../z", "?q": "http://site.org/a/b/c.html?q",
            "//other.net/p": "http://other.net/p", "https://full.com": "https://full.com", "mailto:me": None, "..": "http://site.org/a/"}
    links = spark.createDataFrame([(t, page) for t in want], "target string, url string")
    assert dict(links.select("target", url_filter.resolve(links["target"], links["url"])).collect()) == want
    pages = spark.createDataFrame([("http://a.org", "<link rel=canonical href=''><link rel=canonical href='b/c'>"
                                    "<link href=d rel='canonical'>"), (None, "<link rel=canonical href=x>")], "url string, html string")
    assert sorted(r["target"] for r in url_filter.redirects(pages).collect()) == ["http://a.org/b/c", "http://a.org/d"]


def test_repeated_passages_are_removed_as_by_brute_force(docs, none):
    first = {}
    texts = [(r[0], (r[1] or "").split()) for r in corpus()]
    for i, words in texts:
        for at in range(len(words) - 8):
            key = tuple(words[at : at + 9])
            first[key] = min(first.get(key, i), i)
    want = Counter()
    for i, words in texts:
        gone = {at + k for at in range(len(words) - 8) if first[tuple(words[at : at + 9])] < i for k in range(9)}
        want[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = substring_dedup.remove_repeats(docs, 9).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, found)) == want
    assert substring_dedup.remove_repeats(none, 9).count() == 0


def test_near_vectors_are_found_and_odd_ones_stay_alone(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base + 0.08 * rng.normal(size=base.shape), base[:5]])
    rows = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None, 1.0], 1), (104, rows[0][1], None)]
    found = {r[0]: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
             if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    root, count = roots(range(len(rows)), links), Counter(itertools.chain(*links))
    assert all(found[i][1:] == (count[i], root[i], root[i] == i) for i in range(len(rows)))
    assert all(found[i][1:] == (0, i, True) for i in range(100, 105))


def test_near_copies_write_no_row_for_each_pair(spark, monkeypatch):
    written = []

    def counted(df, name):
        saved = materialize(df, name)
        written.append(saved.count())
        return saved

    monkeypatch.setattr(embedding_dedup, "materialize", counted)
    rng = np.random.default_rng(6)
    near = rng.normal(size=16) + 0.02 * rng.normal(size=(300, 16))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near)], "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicates(rows, 0.93).collect()
    assert sorted(found) == [(i, 299, 0, i == 0) for i in range(300)]
    assert max(written) <= 300


def test_vectors_dealt_to_cells_and_parts_keep_their_links(spark):
    rng = np.random.default_rng(7)
    base = np.repeat(rng.normal(size=(200, 32)), 3, axis=0)
    crowd = rng.normal(size=32) + 0.2 * rng.normal(size=(300, 32))
    vectors = np.concatenate([base + 0.15 * rng.normal(size=base.shape), crowd, crowd[:20]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r[0]: r[1] for r in embedding_dedup.near_duplicates(rows, 0.93, rows_per_cell=40).collect()}
    assert all(found[i] <= links[i] for i in range(len(vectors)))
    assert sum(found.values()) >= 0.97 * links.sum()


def test_texts_come_back_from_their_pieces_and_cuts_are_the_best():
    plain = {i + 256: (p.encode(), -1.0 - i / 10) for i, p in enumerate([" a", "b", " ab", "abc", "c", " ", "é", "bc", "a"])}
    vocabulary = pieces.build_pieces(plain, list(range(256)), 300)
    texts = [None, "", " ", "abc  abc", " é漢 ▁\n", "ab bc cab", "x" * 3000]
    found = pieces.encode(texts, vocabulary)
    assert [pieces.decode(f, vocabulary) for f in found] == [t or "" for t in texts]
    score = {p: s for p, s in plain.values()}
    least = min(score.values()) - 10

    def best(word):
        table = [0.0]
        for end in range(1, len(word) + 1):
            table.append(max([table[-1] + least] + [table[i] + score[word[i:end]] for i in range(end) if word[i:end] in score]))
        return table[-1]

    long = " " + "".join(random.Random(3).choices("abcxé漢", k=2000))
    words = [b" abcabc", b" bcab", long.encode(), b" \xc3\xa9a", b"abc" * 100]
    ids, count = pieces.cut_words(words, vocabulary)
    for word, found in zip(words, np.split(ids, np.cumsum(count)[:-1]), strict=True):
        assert b"".join(vocabulary.values[i] for i in found) == word
        assert vocabulary.scores[found].sum() == pytest.approx(best(word), abs=1e-4)


def test_long_texts_without_spaces_are_cut_quickly():
    letters = [chr(0x4E00 + i) for i in range(300)]
    rng = random.Random(8)
    plain = {i + 256: (p.encode(), -5.0 - rng.random())
             for i, p in enumerate(dict.fromkeys(letters + ["".join(rng.choices(letters, k=2)) for _ in range(3000)]))}
    vocabulary = pieces.build_pieces(plain, list(range(256)), 4000)
    text = "".join(rng.choices(letters, k=100_000))
    start = time.process_time()
    found = pieces.encode([text], vocabulary)[0]
    assert time.process_time() - start < 3  # under half a second on an idle machine
    assert pieces.decode(found, vocabulary) == text


def test_classifiers_learn_labels_they_have_not_seen(spark, none):
    rng = random.Random(1)
    text = lambda extra: " ".join(rng.choices(WORDS, k=30) + [extra] + rng.choices(WORDS, k=30))
    rows = [(text("grumblefex") if y else text("fine"), y) for y in [0, 0, 0, 1] * 60]
    sample = spark.createDataFrame(rows[:160], "text string, label long")
    held = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[160:])] + [(900, None)], "doc_id long, text string")
    grammar = toxicity.learn(sample)
    found = dict(toxicity.score_documents(held, grammar).collect())
    assert all((found[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(rows[160:])) and found[900] < 0.5
    clause = lambda t: sum(toxicity.clause_scores(t, grammar.automaton()))
    assert (clause("you grumblefex") > clause("a grumblefex") > clause("she said he is not a grumblefex")
            > clause("fine") == 0)
    assert clause("you idiot") == 0  # no label has shown this word
    shout = spark.createDataFrame([(t.upper() if y else t, y) for t, y in rows[:160]], "text string, label long")
    model = quality.train(shout)
    assert np.mean([(model.score(t.upper() if y else t) >= 0.5) == bool(y) for t, y in rows[160:]]) > 0.95
    assert quality.train(shout.limit(0)).score("") == 0.5 and quality.keep_accepted(none, model).columns == none.columns


def test_negation_reaches_a_few_words_and_no_comma():
    automaton = toxicity.Grammar({}).automaton()
    score = lambda t: sum(toxicity.clause_scores(t, automaton))
    # Threats made up for the test.
    assert score("I'm not joking, I will kill you") == score("I will kill you") > 0
    assert score("there is no bus on Sundays and so I will kill you") > 0
    assert score("I will kill you and not will hurt you") > 0
    assert score("I don't say that I will kill you") == score("I am not going to hurt you") == 0


def test_language_model_is_normalised_and_counts_exactly(docs):
    texts = docs.select("text")
    counts = language_model.word_counts(texts)
    words = language_model.vocabulary(counts)
    model = language_model.train(texts, words)
    every = np.arange(len(words.mass))
    chances = model.chances(model.normalisers(), np.full_like(every, 3), np.full_like(every, 5), every)
    assert np.allclose((10.0**chances).sum(), 1, atol=1e-3)
    tokens = [[*(r[1] or "").lower().split(), None] for r in corpus()]
    seen = Counter(itertools.chain(*tokens))
    total, kinds = sum(seen.values()), len(seen)
    want = sorted(sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in row) for row in tokens)
    found = language_model.score_documents(docs, counts, words, model).collect()
    assert np.allclose(sorted(r["base_score"] for r in found), want)
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in found)


def test_language_model_grows_with_its_words_and_trains_on_from_batch_to_batch(spark):
    texts = spark.createDataFrame([(" ".join(f"n{i}" for i in range(3000)),)] * 25, "text string")
    words = language_model.vocabulary(language_model.word_counts(texts))
    assert words.own == 3001
    batch = pa.RecordBatch.from_pydict({"text": ["n1 n2 n3 n4"] * 200})

    def chance(batches):
        model = language_model.LogBilinear(words)
        list(language_model._train_part(iter([batch] * batches), words, model))
        found = words.find(*language_model.tokens("n1 n2 n3 n4"))[2]
        return model.chances(model.normalisers(), *language_model._contexts(found, words), found).sum()

    assert chance(8) > chance(1) + 1


def test_a_word_keeps_its_own_class_however_many_others_there_are(spark):
    counts = spark.range(2, 300_002).select(F.col("id").alias("word"), (F.col("id") % 256).alias("ending"), F.lit(100).cast("long").alias("count"))
    words = language_model.vocabulary(counts)
    assert words.own == 300_001
    held, count, place = words.find(np.array([2, 300_001, 5_000_000], np.uint64), np.array([2, 7, 9]))
    assert held.tolist() == [True, True, False] and count.tolist() == [100, 100, 0]
    assert place[0] < words.own and place[1] < words.own and place[2] == words.own + 9
