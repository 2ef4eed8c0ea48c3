"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Several global orders of all n-grams filter the candidates.  Under a random
order, two sets of similarity ``s`` have the same first n-gram with
probability ``s``.  A filter is a group of four orders: both sets must have
the same prefix under all four, so the filters of the single orders are
intersected before anything is compared.  There are as many groups as leave a
pair at the threshold a chance of one in a billion to pass none of them.

Candidates are then verified on their whole sets.  To group thousands of near
copies without comparing all their pairs, every candidate is first compared
with one leader per bucket; only pairs that are still in different components,
and that could reach the threshold given how many of their n-grams no other
candidate has and how far each is from the leader, are compared after that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pricewell.llm.components import connected_components
from pricewell.llm.tables import join_groups, materialize, packed
from pricewell.llm.tokens import hash_ngrams, hash_words, mix

ORDERS_PER_FILTER = 4
MISS = 1e-9
_CHUNK = 8192


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text, A-Z lower-cased.  A
    text of fewer words is one n-gram; without words the set is empty."""
    words = hash_words((text or "").encode().lower())
    return np.unique(hash_ngrams(words, min(n, len(words)))) if len(words) else words


def set_node(grams: np.ndarray) -> int:
    """An id that equal sets share."""
    return int(mix(np.array([grams.sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def filter_keys(grams: np.ndarray, filters: int) -> np.ndarray:
    """For each filter, a key of the set's first n-grams under its orders."""
    rng = np.random.Generator(np.random.PCG64(3))
    orders = (rng.integers(0, 2**32, filters * ORDERS_PER_FILTER, dtype=np.uint32) | np.uint32(1))[:, None]
    first = np.full(len(orders), 2**32 - 1, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _CHUNK):
        placed = orders * short[at : at + _CHUNK]
        placed ^= placed >> np.uint32(15)
        placed *= np.uint32(0x2C1B3C6D)
        np.minimum(first, placed.min(axis=1), out=first)
    prefix = first.astype(np.uint64).reshape(filters, ORDERS_PER_FILTER)
    key = np.arange(filters, dtype=np.uint64)
    for i in range(ORDERS_PER_FILTER):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + prefix[:, i])
    return key.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], n: int, filters: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, keys = [], [], []
        for text in batch.column(1):
            grams = ngram_set(text.as_py(), n)
            sizes.append(len(grams))
            nodes.append(set_node(grams) if len(grams) else None)
            keys.append(filter_keys(grams, filters) if len(grams) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "node", "size", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [ngram_set(text.as_py(), n) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
             pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())],
            ["node", "size", "grams", "packed"])


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distance, linked = [], []
        for left, right in zip(batch.column(2), batch.column(3), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (left, right))
            both = np.concatenate((a, b))
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            distance.append(1 - shared / (len(both) - shared))
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(distance, pa.float64()), pa.array(linked, pa.bool_())],
            ["a", "b", "distance", "linked"])


def _reachable(percent: int) -> Column:
    """Whether sets of sizes ``size_a, size_b`` can be linked if ``lone_a,
    lone_b`` of their n-grams occur in no other candidate."""
    most = F.least(F.col("size_a") - F.col("lone_a"), F.col("size_b") - F.col("lone_b"))
    return 100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)


def similarity_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose n-gram sets are at least ``percent`` % similar.

    ``docs`` has ``doc_id, text``; other columns are not read.  Returns for
    every row ``doc_id, n_shingles`` (size of the set) and ``component_id``,
    the smallest ``doc_id`` reachable by links.  Null and empty texts have an
    empty set and link with nothing.  Rows with equal sets, repeated rows
    included, are always linked.

    N-grams are compared by hash: 64 bits decide which sets are equal, 32 bits
    of each n-gram count in a comparison.
    """
    filters = math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ORDERS_PER_FILTER)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(
        texts.mapInArrow(lambda batches: _signatures(batches, n, filters),
                         "doc_id long, node long, size long, keys array<long>"), "signatures")
    nodes = materialize(
        signed.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.first("keys").alias("keys")), "nodes")

    spots = nodes.select("node", F.posexplode("keys").alias("place", "key"))
    busy = spots.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    spots = materialize(spots.join(busy, "key"), "candidates")

    # Whole sets of the candidates only, one document for each distinct set.
    wanted = spots.select("node").distinct().join(nodes, "node").select(F.col("least_id").alias("doc_id"))
    sets = materialize(
        texts.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(
            lambda batches: _sets(batches, n), "node long, size long, grams array<long>, packed binary"), "sets")
    lone = (sets.select("node", F.explode("grams").alias("gram")).groupBy("gram")
            .agg(F.count("*").alias("holders"), F.max("node").alias("node")).where("holders = 1")
            .groupBy("node").agg(F.count("*").alias("lone")))
    facts = (sets.select("node", "size").distinct().join(lone, "node", "left")
             .select("node", "size", F.coalesce("lone", F.lit(0)).alias("lone"))
             .where(100 * (F.col("size") - F.col("lone")) >= percent * F.col("size")))
    spots = materialize(spots.join(facts, "node"), "reachable")

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select("key", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "size", "lone", *more)))

    def compared(pairs: DataFrame) -> DataFrame:
        packed = sets.select("node", "packed")
        return materialize(
            pairs.join(packed.toDF("a", "packed_a"), "a").join(packed.toDF("b", "packed_b"), "b")
            .select("a", "b", "packed_a", "packed_b")
            .mapInArrow(lambda batches: _compare(batches, percent), "a long, b long, distance double, linked boolean"), "compared")

    def ends() -> list[Column]:
        return [F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")]

    leaders = spots.groupBy("key").agg(F.min(F.struct("lone", "node", "size")).alias("first")).select("key", "first.*")
    led = compared(
        side(spots, "a").join(side(leaders, "b"), "key")
        .where((F.col("node_a") != F.col("node_b")) & _reachable(percent)).select(*ends()).distinct())

    links = led.where("linked").select("a", "b")

    labelled = (spots.join(connected_components(links), "node", "left")
                .withColumn("part", F.coalesce("component", "node")))
    mixed = labelled.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    # How far each candidate is from its bucket's leader: two that differ in
    # this by more than a link allows cannot be linked themselves.
    to_leader = (labelled.join(mixed.select("key"), "key").join(leaders.select("key", F.col("node").alias("leader")), "key")
                 .withColumn("a", F.least("node", "leader")).withColumn("b", F.greatest("node", "leader"))
                 .join(led.select("a", "b", "distance"), ["a", "b"], "left").drop("a", "b")
                 .withColumn("distance", F.when(F.col("node") == F.col("leader"), 0.0).otherwise(F.col("distance"))))
    open_spots = materialize(to_leader.join(nodes.select("node", "keys"), "node"), "open")
    apart = F.abs(F.col("distance_a") - F.col("distance_b")) > 1 - percent / 100 + 1e-6
    # A pair counts in the first bucket that it shares.
    first_shared = F.array_position(F.zip_with("keys_a", "keys_b", lambda x, y: x == y), True) == F.col("place_a") + 1
    late = compared(
        side(open_spots, "a", "part", "distance", "keys", "place")
        .join(side(open_spots, "b", "part", "distance", "keys"), "key")
        .where((F.col("part_a") < F.col("part_b")) & _reachable(percent) & ~F.coalesce(apart, F.lit(False)) & first_shared)
        .select(*ends()).distinct()).where("linked").select("a", "b")

    classes = materialize(
        nodes.select("node", "least_id").join(connected_components(links.union(late)), "node", "left")
        .select("node", "least_id", F.coalesce("component", "node").alias("class")), "classes")
    least_ids = materialize(
        classes.groupBy("class").agg(F.min("least_id").alias("component_id"), F.count("*").alias("members")), "least-ids")
    known = join_groups(classes, least_ids, "class", "members").select("node", "component_id")
    return signed.select("doc_id", "node", "size").join(known, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_representatives(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near copies: of
    each component the document with the smallest id stays.  Rows that repeat
    an id stay or go together; rows with a null id stay."""
    judged = similarity_components(docs.select("doc_id", "text"), n, percent)
    copies = (judged.groupBy(F.col("doc_id").alias("copy_id"))
              .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays").select("copy_id"))
    return packed(docs).join(copies, F.col("row.doc_id") == F.col("copy_id"), "left_anti").select("row.*")
