"""Score toxicity with a weighted finite-state grammar over clauses.

One automaton over the text (Aho-Corasick) finds the terms of five small
grammars.  Insults are learned from labelled documents, as words or as word
stems, each with a weight; threats, targets, negation and reported speech are
short lists.  Within a clause the terms drive a composed automaton that
carries the clause's state: a threat needs a target, a target makes an insult
worse, and negation just before or reported speech around it make it count
less.  Negation reaches a few words and no comma.
A document's score comes from its worst clause and the sum of all clauses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewell.llm.ngram_join import ngram_set
from pricewell.llm.tables import materialize

SAMPLE = 12_000
_STEMS = range(4, 8)

THREAT, TARGET, NEGATION, REPORT, INSULT = range(5)
PHRASES = {
    THREAT: ["i will kill", "will kill", "going to kill", "will hurt", "going to hurt", "will find", "will destroy",
             "deserve to die", "should die", "hope you die", "kill yourself"],
    TARGET: ["you", "your", "yours", "yourself", "you are", "he", "she", "they", "them", "these people", "those people"],
    NEGATION: ["not", "no", "never", "isn't", "aren't", "wasn't", "don't", "nobody", "without"],
    REPORT: ["said", "says", "wrote", "quoted", "called", "reported", "claimed", "according to", "allegedly"],
}
THREAT_WEIGHT = 3.0

# A negation and the up to four words after it that it can negate.
_REACH = re.compile(r"[^ .,]+(?: +[^ .,]+){0,4}")

# Letters of any alphabet, apostrophes and commas stay, clause ends become a full
# stop and all else a space, byte by byte, so offsets and word ends are kept.
_CLEAN = bytes(
    c if chr(c).isalpha() and c < 128 or c >= 128 or chr(c) in "'," else ord(".") if chr(c) in ".!?;:\n" else ord(" ")
    for c in range(256))


def _clean(text: str | None) -> str:
    """Lower-cased text, one character for each byte of its UTF-8."""
    return (text or "").lower().encode().translate(_CLEAN).decode("latin-1")


@dataclass
class Grammar:
    """Learned insults (term to weight; a stem ends in ``*``) and how the
    features of a document are weighed."""

    insults: dict[str, float]
    scale: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        """The union of all transducers; a term carries its readings."""
        readings: dict[str, list] = {}
        for kind, phrases in PHRASES.items():
            for phrase in phrases:
                readings.setdefault(phrase, []).append((len(phrase), kind, 0.0, False))
        for term, weight in self.insults.items():
            stem = term.endswith("*")
            plain = term.rstrip("*").encode().decode("latin-1")
            readings.setdefault(plain, []).append((len(plain), INSULT, weight, stem))
        found = ahocorasick.Automaton()
        for term, values in readings.items():
            found.add_word(term, values)
        found.make_automaton()
        return found


def _clause(data: str, terms: list[tuple[int, int, float, int]]) -> float:
    """Run the composed automaton over the terms of one clause, in order: the
    start, kind, weight and size of each."""
    reported = targeted = threat = False
    total, reach = 0.0, 0
    for start, kind, weight, size in terms:
        negated = start < reach
        if kind == NEGATION:
            reach = _REACH.match(data, start).end()
        elif kind == REPORT:
            reported = True
        elif kind == TARGET:
            targeted = True
        elif kind == THREAT:
            threat = threat or not negated
            if negated:  # also for a threat that begins within this one
                reach = max(reach, start + size)
        else:
            total += weight * (0.5 if negated else 1.0)
            reach = 0
    if targeted:
        total = total * 1.25 + THREAT_WEIGHT * threat
    return total * (0.6 if reported else 1.0)


def clause_scores(text: str | None, automaton: ahocorasick.Automaton) -> list[float]:
    """Scores of the clauses of a whole text that hold an insult or a threat."""
    data = _clean(text)
    found: dict[int, tuple[int, float, int]] = {}
    for end, readings in automaton.iter(data):
        for size, kind, weight, stem in readings:
            start = end - size + 1
            if (start and data[start - 1] not in " .,") or (not stem and end + 1 < len(data) and data[end + 1] not in " .,"):
                continue
            if start not in found or (kind, weight, size) > found[start]:
                found[start] = (kind, weight, size)
    clauses: list[list] = []
    last = None
    for start in sorted(found):
        if last is None or data.find(".", last, start) >= 0:
            clauses.append([])
        clauses[-1].append((start, *found[start]))
        last = start
    return [s for c in clauses if (s := _clause(data, c)) > 0]


def _document(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    scores = clause_scores(text, automaton)
    return (max(scores), math.log1p(sum(scores))) if scores else (0.0, 0.0)


def _terms(text: str) -> set[str]:
    """Distinct words of a text and their stems (marked ``*``)."""
    words = set(_clean(text).translate({44: " ", 46: " "}).encode("latin-1").decode(errors="replace").split())
    return words | {f"{w[:n]}*" for w in words for n in _STEMS if len(w) > n}


def _count_terms(batches: Iterator[pa.RecordBatch], wanted: frozenset | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, int] = {}
        for text in batch.column(0):
            terms = _terms(text.as_py())
            for term in terms if wanted is None else terms & wanted:
                counts[term] = counts.get(term, 0) + 1
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(counts.keys(), pa.string()), "held": pa.array(counts.values(), pa.int64())})


def _with_form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        form = [int(s.view(np.int64)[0]) if len(s := ngram_set(t.as_py(), 3)) else 0 for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(form, pa.int64())], ["text", "label", "form"])


def learn(sample: DataFrame) -> Grammar:
    """Learn the insults from ``text, label`` rows (1 is toxic).

    Of near copies, one counts.  A term is taken if it is at least six times
    as frequent in toxic documents and too much so for chance, given how many
    terms are tried.  Without toxic rows only the listed phrases score.
    """
    sample = materialize(
        sample.mapInArrow(_with_form, "text string, label long, form long").dropDuplicates(["form", "label"]), "forms")
    toxic, clean = (sample.where(F.col("label") == y).select("text") for y in (1, 0))

    def counts(rows: DataFrame, wanted: frozenset | None) -> DataFrame:
        return (rows.mapInArrow(lambda batches: _count_terms(batches, wanted), "term string, held long")
                .groupBy("term").agg(F.sum("held").alias("held")))

    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    # Bounded by the sample: terms of its toxic documents that occur in several.
    tried = {r["term"]: r["held"] for r in counts(toxic, None).where("held >= 3").collect()}
    against = {r["term"]: r["held"] for r in counts(clean, frozenset(tried)).collect()}
    insults = {}
    for term, held in tried.items():
        other = against.get(term, 0)
        weight = math.log((held + 0.5) / (bad + 1)) - math.log((other + 0.5) / (good + 1))
        expected = (held + other) * bad / (bad + good)
        surprise = held * math.log(held / expected) - held + expected
        if weight > math.log(6) and surprise > math.log(len(tried)) + 1:
            insults[term] = weight
    return Grammar(insults, _fit(sample, Grammar(insults)))


def _features(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    automaton = grammar.automaton()
    for batch in batches:
        found = [_document(t.as_py(), automaton) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)] + [batch.column(1)], ["worst", "all", "label"])


def _fit(sample: DataFrame, grammar: Grammar) -> np.ndarray:
    """Logistic regression of the label on the two features, kept near a prior."""
    rows = sample.mapInArrow(lambda b: _features(b, grammar), "worst double, all double, label long").toArrow()
    x = np.stack([np.ones(len(rows)), *(rows.column(i).to_numpy() for i in (0, 1))], axis=1)
    y = rows.column(2).to_numpy()
    prior = scale = grammar.scale
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        slope = x.T @ (y - chance) - (scale - prior)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.eye(3), slope)
        scale = scale + step * min(1.0, 0.5 / (np.abs(step).max() + 1e-12))
    return scale


def _score(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    automaton = grammar.automaton()
    for batch in batches:
        found = np.array([(1.0, *_document(t.as_py(), automaton)) for t in batch.column(1)]).reshape(-1, 3)
        score = 1 / (1 + np.exp(-np.clip(found @ grammar.scale, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])


def score_documents(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``, from the whole
    text; null and empty texts get the score of a text without any term."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _score(batches, grammar), "doc_id long, score double")
