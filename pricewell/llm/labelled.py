"""Labelled training documents and the split that holds some of them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricewell.llm.tables import materialize


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, drawn by a hash
    of the id, so a larger corpus gives an equally spread sample.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, label``, 0 or 1.
    Rows with a null label or id are left out.  The drawn ids are few by
    construction and are sent to every executor.
    """
    drawn = (labels.where("label is not null and doc_id is not null").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return materialize(
        docs.join(F.broadcast(drawn), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"),
                                                       F.col("label").cast("long").alias("label")), "sample")
