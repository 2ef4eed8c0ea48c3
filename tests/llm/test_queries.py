"""The corpus jobs and the pipeline, run as registered over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from pricewell.llm import queries

LETTERS = "bcdfghklmnprstvz"


def made_up_documents():
    """Plain prose, poor and toxic texts, copies, a shared passage and odd rows.
    All texts are invented for the test."""
    rng = random.Random(11)
    words = ["".join(rng.choices(LETTERS, k=2)) + "ar" + rng.choice(LETTERS) for _ in range(500)]
    shared = " ".join(rng.choices(words, k=20))
    rows = []
    for i in range(240):
        text = " ".join(rng.choices(words, k=rng.randint(20, 60)))
        if i % 4 == 1:
            text = " ".join(rng.choices(["click", "buy", "$$$", "now!!!", "free"], k=40)) + f" {i}"
        if i % 10 == 2:
            text += " You are a worthless grumbat."
        if i % 30 == 4:
            text = f"{text} {shared} end {i}"
        rows.append((i, text, "en", f"s{i % 4}" if i % 9 else None, len(text)))
    copies = [(300, rows[0][1].upper()), (301, rows[0][1]), (302, rows[3][1] + " more"), (303, None), (304, ""), (305, " \n"),
              (306, "x" * 200_000), (307, " ".join(rng.choices(words, k=30_000)))]
    return rows + [(i, t, None, "s1", None) for i, t in copies]


TABLES = {
    "documents": (made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long"),
    "labels": ([(i, int(i % 4 != 1), int(i % 10 == 2)) for i in range(240)], "doc_id long, quality int, toxic int"),
    "pages": ([(i, u, None) for i, u in enumerate([
        "http://a.Example.org/es/x", "https://example.org/en/12", "http://example.org/en/2", "http://badexample.org/es/",
        "http://x.com/fr/1", "http://x.com/de/1?q", "http://x.com", "no scheme", None, "http://EXAMPLE.org#/es/"])],
        "page_id long, url string, html string"),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """One folder with the tables and one with the same tables without rows."""
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_the_last_of_equal_texts_stays(spark, folders):
    full, empty = folders
    groups = defaultdict(list)
    for i, text, *_ in TABLES["documents"][0]:
        groups[(text or "").lower()].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    found = queries.exact_copies(spark, full).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert queries.exact_copies(spark, empty).count() == 0


def test_passages_of_earlier_documents_go(spark, folders):
    full, empty = folders
    first, texts = {}, [(i, words_of(t)) for i, t, *_ in TABLES["documents"][0]]
    for i, words in texts:
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    want = set()
    for i, words in texts:
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(13)}
        want.add((i, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert sum(w[2] > 0 for w in want) > 5
    found = queries.repeated_passages(spark, full).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert queries.repeated_passages(spark, empty).count() == 0


def test_the_longest_rule_judges_a_page(spark, folders):
    full, empty = folders
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in queries.page_verdicts(spark, full).collect()}
    assert found[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("example.org", "/en/2", "org/", "allow")
    assert found[3] == ("badexample.org", "/es/", "org/", "allow")
    assert found[4] == ("x.com", "/fr/1", "com/fr/", "allow")
    assert found[5] == ("x.com", "/de/1", "com/de/", "block")
    assert found[6][:3] == ("x.com", "", None)
    assert found[7][:3] == found[8][:3] == ("", "", None)
    assert found[9][:2] == ("example.org", "")
    assert queries.page_verdicts(spark, empty).count() == 0


def test_sources_get_their_share_of_the_mix(spark, folders):
    full, empty = folders
    found = queries.mixed_sources(spark, full).collect()
    size = {i: len(words_of(t)) for i, t, *_ in TABLES["documents"][0]}
    assert {r["doc_id"]: r["size"] for r in found} == size and len(found) == len(size)
    total, taken, target = Counter(), Counter(), {}
    for r in found:
        total[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = dict(zip([*sorted(s for s in total if s), None], [3, 1, 2, 3, 1], strict=True))
    want, left, open_sources = {}, 1.5 * sum(total.values()), set(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if unit * weights[s] > 2 * total[s]}
        for s in over or open_sources:
            want[s] = min(unit * weights[s], 2 * total[s])
            left -= want[s]
        open_sources -= over or set(open_sources)
    longest = max(size.values())
    assert all(target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= longest for s in total)
    assert queries.mixed_sources(spark, empty).count() == 0


@pytest.mark.parametrize("scores, folds, held, column", [
    (queries.quality_scores, 3, 1, 1), (queries.toxicity_scores, 5, 0, 2)])
def test_labels_of_held_out_documents_are_foretold(spark, folders, scores, folds, held, column):
    full, empty = folders
    found = {r["doc_id"]: r for r in scores(spark, full).collect()}
    assert len(found) == len(TABLES["documents"][0])
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % folds == held)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    hits = [found[r[0]]["predicted"] == r[column] for r in TABLES["labels"][0] if found[r[0]]["held_out"]]
    assert sum(hits) >= 0.95 * len(hits) > 20
    assert scores(spark, empty).count() == 0


def test_the_pipeline_drops_poor_texts_and_copies_and_encodes_the_rest(spark, folders):
    full, empty = folders
    kept = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, full).where("exact").collect())
    assert kept and all(i % 4 != 1 for i in kept if i < 240)
    assert len(kept.keys() & {0, 300, 301}) <= 1 and len(kept.keys() & {3, 302}) <= 1
    assert corpus_pipeline.run(spark, empty).count() == 0
