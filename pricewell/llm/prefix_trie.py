"""Prefix trie of conversations: which openings they share, and what a cache
of shared openings would save.

Conversations that start with the same turns share nodes.  Totals over
subtrees are computed by time-forward processing:

1. Every conversation is hashed turn by turn; equal prefixes have equal
   hashes, so one aggregation gives all nodes.
2. Nodes are dealt into shards of whole subtrees.  In a shard they are sorted
   by falling depth (Spark's external sort), and each passes its totals to its
   parent through a priority queue that spills to disk.
3. The few nodes above the shards are processed alike, starting from the
   totals of the shard roots.

However many conversations share a prefix, they are combined before the
shuffle, and no step holds a whole subtree, level or conversation in memory.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricewell.llm.tables import materialize

# Turns below a node, counted once per conversation, up to which its subtree
# stays in one shard; and messages a queue holds in memory.
SHARD_TURNS = 200_000
QUEUE_ROWS = 500_000
_ROOT = bytes(16)
_IDS_A_CHUNK = 4096
_TOTALS = ("n_children", "n_leaves", "saved_tokens")


class SpillingQueue:
    """A priority queue of ``(key, values)`` that keeps at most ``most``
    messages in memory; the others wait in sorted, unnamed temporary files."""

    def __init__(self, most: int = QUEUE_ROWS):
        self.most, self.held, self.runs = most, [], []

    def push(self, key: tuple, values: tuple) -> None:
        heapq.heappush(self.held, (key, values))
        if len(self.held) > self.most:
            run = tempfile.TemporaryFile()
            for message in sorted(self.held):
                pickle.dump(message, run)
            run.seek(0)
            self.held = []
            self._wait(run)

    def _wait(self, run) -> None:
        try:
            heapq.heappush(self.runs, (*pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and yield the values of all messages for ``key``, which must
        be the smallest key in the queue if it is there at all."""
        while self.held and self.held[0][0] == key:
            yield heapq.heappop(self.held)[1]
        while self.runs and self.runs[0][0] == key:
            _, values, _, run = heapq.heappop(self.runs)
            yield values
            self._wait(run)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's prefixes; its rows come in order, the root first."""
    node = _ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("turn_hash").to_pylist(), strict=True):
            parent, node = (node, hashlib.blake2b(node + turn, digest_size=16).digest()) if depth else (None, _ROOT)
            nodes.append(node)
            parents.append(parent)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("conv_id", "depth", "length", "n_bytes")]
            + [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
            ["conv_id", "depth", "length", "n_bytes", "node", "parent"])


def pass_totals(batches: Iterator[pa.RecordBatch], most: int = QUEUE_ROWS) -> Iterator[pa.RecordBatch]:
    """Add up subtree totals.  Nodes come by falling depth, then by ``node``;
    their totals so far cover what is below them in other shards.  A node that
    is the root of its ``shard`` has no parent here."""
    queue = SpillingQueue(most)
    for batch in batches:
        rows = batch.to_pydict()
        for i, (node, parent, depth) in enumerate(zip(rows["node"], rows["parent"], rows["depth"], strict=True)):
            children, leaves, saved = (rows[c][i] for c in _TOTALS)
            for below in queue.take((-depth, node)):
                children, leaves, saved = children + 1, leaves + below[0], saved + below[1]
            leaves = leaves or 1
            saved += (rows["n_convs"][i] - 1) * rows["n_bytes"][i]
            if parent is not None and rows["shard"][i] != node:
                queue.push((1 - depth, parent), (leaves, saved))
            for name, value in zip(_TOTALS, (children, leaves, saved), strict=True):
                rows[name][i] = value
        yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined id chunks, which come in order."""
    node, sha = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key != node:
                done += [(node, sha.hexdigest())] if sha else []
                node, sha = key, hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield _ended(done)
    if sha:
        yield _ended([(node, sha.hexdigest())])


def _ended(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())], ["node", "ends_sha256"])


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix, the empty one included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), "turn",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)).alias("turn_hash"),
        role.alias("role"), text.alias("text")).where("conv_id is not null")
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    starts = ids.distinct().withColumn("said", F.lit(0))
    own = Window.partitionBy("conv_id")
    placed = said.unionByName(starts, allowMissingColumns=True).select(
        "conv_id", "turn_hash", F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        (F.row_number().over(own.orderBy("said", F.asc_nulls_first("turn"), "role", "text")) - 1).cast("long").alias("depth"),
        (F.count("*").over(own) - 1).alias("length"))
    return placed.sortWithinPartitions("conv_id", "depth").mapInArrow(
        _chain, "conv_id long, depth long, length long, n_bytes long, node binary, parent binary")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by
    ``turn`` (null first; ties by role, then text) and are equal if role and
    text are; null roles and texts count as empty.  ``conversations`` may name
    further ``conv_id`` values, which have no turns.  Rows with a null
    ``conv_id`` are left out, other columns are not read, and repeated rows are
    repeated turns.  Without any conversation there is no node.

    A node is a distinct sequence of first turns; its members are the
    conversations that start with it.  Returns ``conv_id`` (smallest member),
    ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes of its subtree,
    itself included), ``saved_tokens`` (over its subtree, the text bytes of
    each node's last turn that its members but one repeat) and ``ends_sha256``
    (of the comma-joined ids, in order, of members that end here).
    """
    steps = materialize(_prefixes(turns, conversations), "prefixes")
    nodes = materialize(
        steps.groupBy("node", "parent", "depth", "n_bytes").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("below")), "nodes")

    light = nodes.where(F.col("below") <= shard_turns)
    roots = steps.join(light.select("node"), "node").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    fresh = [F.lit(0).cast("long").alias(c) for c in _TOTALS]
    columns = ["node", "parent", "depth", "n_bytes", "conv_id", "n_convs"]
    schema = ("node binary, parent binary, depth long, n_bytes long, conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, shard binary")
    order = [F.desc("depth"), F.asc("node")]
    lower = materialize(
        light.join(roots, "conv_id").repartition("shard").sortWithinPartitions(*order)
        .select(*columns, *fresh, "shard").mapInArrow(pass_totals, schema), "subtrees")

    from_shards = lower.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    upper = (nodes.where(F.col("below") > shard_turns).join(from_shards, "node", "left")
             .select(*columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in _TOTALS), F.lit(None).cast("binary").alias("shard"))
             .repartition(1).sortWithinPartitions(*order).mapInArrow(pass_totals, schema))

    chunk = F.floor(F.col("conv_id") / _IDS_A_CHUNK)
    ends = (steps.where("depth = length").groupBy("node", chunk.alias("chunk"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (lower.union(upper).join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
