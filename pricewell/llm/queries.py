"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Each reads its whole table, applies one operator of this subpackage with
production parameters and returns its result, one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricewell.llm import embedding_dedup, exact_dedup, language_model, lexical_search, mixing, ngram_join, pieces, quality, substring_dedup, suffix_dedup, toxicity, url_filter
from pricewell.llm.labelled import fold, training_sample
from pricewell.llm.tables import materialize, read
from pricewell.operators.ordering import with_positions
from pricewell.session import new_run_dir

# Words the mix holds per word of all sources, and the weights its sources
# take in turn.
MIX_SHARE = 1.5
MIX_WEIGHTS = (3, 1, 2)

# Host and path rules for crawled pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def exact_copies(spark, folder):
    """Which document of each group of equal texts stays, by a fresh digest index."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    index = exact_dedup.open_index(spark, new_run_dir(spark, "digest-index"), docs.count())
    return exact_dedup.judge_rows(exact_dedup.add_batch(docs, index))


def cycled_weights(sources):
    """Weights 3, 1, 2 in turn for the distinct ``source`` values in code
    point order, null last."""
    placed = with_positions(sources.distinct(), [F.asc_nulls_last("source")])
    turn = (F.col("position") - 1) % len(MIX_WEIGHTS) + 1
    return materialize(
        placed.select("source", F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), turn.cast("int")).alias("weight")),
        "weights")


def mixed_sources(spark, folder):
    """How many words of each document a mix of all sources takes."""
    docs = read(spark, folder, "documents", "doc_id", "text", "source")
    sizes = materialize(mixing.document_sizes(docs), "sizes")
    plan = materialize(mixing.plan_mix(sizes, cycled_weights(sizes.select("source")), MIX_SHARE), "plan")
    return mixing.repetitions(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def page_verdicts(spark, folder):
    """Allow or block every crawled page by URL rules and its redirects."""
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, action string")
    return url_filter.judge_urls(pages, rules, url_filter.redirects(pages))


def near_vectors(spark, folder):
    """Near-duplicate classes of all embeddings, within each label."""
    vectors = read(spark, folder, "embeddings", "vec_id", "embedding", "label")
    return embedding_dedup.near_duplicates(vectors, 0.93)


def linked_documents(spark, folder):
    """Classes of documents whose sets of 4-word shingles are 85 % similar."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    return ngram_join.similarity_components(docs, n=4, percent=85)


def repeated_passages(spark, folder):
    """What is left of each document without the 13-word passages of earlier ones."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    return substring_dedup.remove_repeats(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
        F.size("spans").alias("n_spans"))


def _held_out(folds, held):
    """Whether a document's labels are kept from training."""
    return F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))


def _sample(spark, folder, column, folds, held, most):
    labels = read(spark, folder, "labels", "doc_id", F.col(column).alias("label"))
    return training_sample(read(spark, folder, "documents", "doc_id", "text"), labels.where(~_held_out(folds, held)), most)


def _predicted(scores, folds, held):
    return scores.select("doc_id", _held_out(folds, held).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark, folder):
    """How likely each document is of good quality; a third of the labels is held out."""
    model = quality.train(_sample(spark, folder, "quality", 3, 1, quality.SAMPLE))
    return _predicted(quality.score_documents(read(spark, folder, "documents", "doc_id", "text"), model), 3, 1)


def toxicity_scores(spark, folder):
    """How likely each document is toxic; a fifth of the labels is held out."""
    grammar = toxicity.learn(_sample(spark, folder, "toxic", 5, 0, toxicity.SAMPLE))
    return _predicted(toxicity.score_documents(read(spark, folder, "documents", "doc_id", "text"), grammar), 5, 0)


def language_model_scores(spark, folder):
    """Log10 probability of each document; a fifth of them is kept from training."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    known = docs.where(~_held_out(5, 1)).select("text")
    counts = language_model.word_counts(known)
    words = language_model.vocabulary(counts)
    scored = language_model.score_documents(docs, counts, words, language_model.train(known, words))
    return scored.select("doc_id", _held_out(5, 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")


def piece_model():
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_codes(spark, folder):
    """Each document as SentencePiece ids, and whether decoding restores it."""
    return pieces.encode_documents(read(spark, folder, "documents", "doc_id", "text"), piece_model())


def benchmark_neighbours(spark, folder):
    """The 20 documents that match each benchmark item best."""
    index = lexical_search.build_index(read(spark, folder, "documents", "doc_id", "text"))
    return lexical_search.search(index, read(spark, folder, "benchmark", "item_id", "text"))


def repeated_bytes(spark, folder):
    """What is left of each document without the 50-byte strings of earlier ones."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return suffix_dedup.remove_repeated_bytes(docs, length=50).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
