"""Prepare a document table for language-model training.

Poor documents, exact copies and near copies go, the sources are mixed to
their weights, and the texts are encoded.  Each stage takes what the one
before it kept, with the columns of ``documents``; the last returns
``doc_id, pieces, exact``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewell.llm import exact_dedup, mixing, ngram_join, pieces, quality, queries
from pricewell.llm.labelled import training_sample
from pricewell.llm.tables import materialize, read
from pricewell.session import new_run_dir


def drop_poor(spark, docs, sf_dir):
    """Drop what a classifier fitted to ``labels`` takes for poor text."""
    labels = read(spark, sf_dir, "labels", "doc_id", F.col("quality").alias("label"))
    model = quality.train(training_sample(docs.select("doc_id", "text"), labels, quality.SAMPLE))
    return quality.keep_accepted(docs, model)


def drop_copies(spark, docs, sf_dir):
    """Keep one document of each group of equal texts."""
    return exact_dedup.keep_new(docs, exact_dedup.open_index(spark, new_run_dir(spark, "digest-index"), docs.count()))


def drop_near_copies(spark, docs, sf_dir):
    """Keep one document of each group that shares most five-word shingles."""
    return ngram_join.keep_representatives(docs)


def mix_sources(spark, docs, sf_dir):
    """Repeat or thin out the sources so that their words follow the weights."""
    return mixing.mix(docs, queries.cycled_weights(docs.select("source")), queries.MIX_SHARE)


def encode(spark, docs, sf_dir):
    """Encode the texts as SentencePiece ids."""
    return pieces.encode_documents(docs, queries.piece_model())


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark, sf_dir):
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
