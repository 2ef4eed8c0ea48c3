"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
reduced to one row per digest, anti-joined with the index by sort-merge on
the buckets (the index itself is not shuffled), and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricewell.llm.tables import ascii_lower, join_groups, materialize, packed

BUCKET_TEXTS = 2_000_000  # texts a bucket should hold at most, 40 bytes each
_LEAST_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256))


def bucket_count(texts: int) -> int:
    """Buckets for an index of so many texts: a power of two."""
    return max(_LEAST_BUCKETS, 1 << (max(texts, 1) // BUCKET_TEXTS).bit_length())


def open_index(spark: SparkSession, path: str, texts: int = 0) -> str:
    """Name of the index table stored under ``path``, which is made if absent.

    ``texts`` is how many the index is to hold over its life; it sets the number
    of buckets when the index is made.  The number is stored with the index
    and holds from then on.
    """
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:24]
    if not spark.catalog.tableExists(name):
        layout = f"{path}/layout"
        spark.createDataFrame([(bucket_count(texts),)], "buckets int").write.mode("ignore").parquet(layout)
        buckets = spark.read.schema("buckets int").parquet(layout).first()[0]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'")
    return name


def index_buckets(spark: SparkSession, index: str) -> int:
    """Number of buckets of an index table."""
    return int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])


def add_batch(docs: DataFrame, index: str) -> DataFrame:
    """Judge a batch of ``doc_id, text`` rows and append its new texts to ``index``.

    A text that the index already holds keeps its old row.  Of equal texts
    that are new, the one with the largest ``doc_id`` stays (a null id counts
    as smallest).  Loading a batch again changes nothing.

    Returns one row per distinct ``(digest, doc_id)`` of the batch: ``doc_id,
    digest, copies`` (rows of the batch with this id and text), ``keep_id``
    and ``group_size`` (rows of the batch with this text).  An empty batch
    gives no rows.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    rows = materialize(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
        .groupBy("digest", "doc_id").agg(F.count("*").alias("copies")), "digests")
    groups = rows.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    new = groups.hint("merge").join(spark.table(index), "digest", "left_anti").select("digest", "keep_id")
    new.repartition(index_buckets(spark, index), "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    held = materialize(groups.drop("keep_id").join(spark.table(index), "digest"), "groups")
    return join_groups(rows, held, "digest", "group_size")


def judge_rows(judged: DataFrame) -> DataFrame:
    """One row per row of the batch: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of rows that repeat both id and text, one is kept."""
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return judged.select("*", copy.alias("copy")).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_new(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that ``add_batch`` keeps, with all their columns.

    Rows that repeat both id and text are reduced to one of them.
    """
    stay = materialize(
        add_batch(docs, index).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select(F.col("doc_id").alias("stay_id"), F.col("digest").alias("stay_digest"), "copies"), "stay")
    rows = packed(docs, F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest"))
    same = (F.col("digest") == F.col("stay_digest")) & F.col("id").eqNullSafe(F.col("stay_id"))
    once, again = stay.where("copies = 1"), stay.where("copies > 1")
    kept = rows.join(once, same, "left_semi")
    if not again.isEmpty():
        kept = kept.union(rows.join(again, same, "left_semi").dropDuplicates(["id", "digest"]))
    return kept.select("row.*")
