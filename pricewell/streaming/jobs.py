"""Streaming jobs over a folder of landed snapshot files.

All of them read the folder with ``readStream`` and a declared schema, keep
their progress in a checkpoint, and write only through sinks that are safe to
replay: Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` functions that overwrite what the same batch id wrote
before.  Times that stand in for a missing stamp come from
``current_timestamp()`` evaluated inside the streaming plan, which Spark
records per micro-batch in its offset log, so a retried batch sees the same
time.  No watermark is set: a late snapshot, however old, is still applied.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewell.operators.silver import DEFAULT_SOURCE, candidates
from pricewell.operators.snapshots import counts_from_status, parse_snapshots
from pricewell.plans.refresh import apply_deltas, daily_summary_updates, derived_built, load_batch, rebuild_derived
from pricewell.schemas import SNAPSHOTS
from pricewell.session import configure, shared_dir
from pricewell.sources.store import TableStore

BATCH_TS = "_batch_ts"


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Landed envelopes as a stream, with the micro-batch time as ``_batch_ts``."""
    configure(spark)
    reader = spark.readStream.schema(SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.json(path) if fmt == "json" else reader.parquet(path)
    return stream.withColumn(BATCH_TS, F.current_timestamp())


def _batch_micros(batch: DataFrame) -> int | None:
    row = batch.select(F.unix_micros(F.min(BATCH_TS))).first()
    return None if row is None or row[0] is None else int(row[0])


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name no other stream gives: batch numbers start again with every new
    checkpoint, so the id that Spark keeps in the checkpoint comes first."""
    stream = spark.read.schema("id string").json(os.path.join(checkpoint, "metadata")).first()["id"]
    return f"stream-{stream}-{batch_id:012d}"


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def incremental_refresh(spark: SparkSession, store: TableStore, landing: str, checkpoint: str,
                        source: str = DEFAULT_SOURCE, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process newly landed snapshots: bronze, silver and every derived table.

    Each micro-batch is one named batch of ``load_batch`` (retry-safe by
    construction), followed by the delta maintenance of the derived tables
    for the (coin, day) pairs it touched.  When the store's derived tables
    were never built, the first batch builds them from all of silver
    instead.  Runs until the folder is drained.
    """
    shared_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        run_us = _batch_micros(batch)
        if run_us is None:
            return
        snapshots = batch.drop(BATCH_TS)
        # The whole micro-batch becomes visible in every table at once.
        with store.transaction():
            result = load_batch(spark, store, snapshots, _batch_name(spark, checkpoint, batch_id), run_us, source)
            if derived_built(store):
                apply_deltas(store, result, run_us)
            else:
                rebuild_derived(store, run_us)

    query = (
        snapshot_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def stream_bronze_append(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive every landed row exactly once through the file sink."""
    rows = snapshot_stream(spark, landing, max_files_per_trigger).select(
        "snapshot_id", "feed", "extracted_at", "received_at", "raw_json", F.col(BATCH_TS).alias("loaded_at")
    )
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def stream_validation_counts(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-snapshot counts, emitted once per snapshot id however often it lands.

    The ids already counted are streaming de-duplication state, kept in the
    checkpoint across restarts."""
    parsed = parse_snapshots(snapshot_stream(spark, landing, max_files_per_trigger))
    status = parsed.select("snapshot_id", "n_entries", "n_valid", "fatal_reason").dropDuplicates(["snapshot_id"])
    query = (
        counts_from_status(status)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def stream_latest_prices(spark: SparkSession, store: TableStore, landing: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest valid price per coin, kept as streaming aggregation state.

    The newest stamp wins; on equal stamps the earliest arrival wins, so a
    late or repeated entry never replaces a newer one.  Each micro-batch's
    changed coins are upserted into the store's latest-price table."""
    parsed = parse_snapshots(snapshot_stream(spark, landing, max_files_per_trigger), extra=[BATCH_TS])
    cands = candidates(parsed, F.col(BATCH_TS))
    # Greatest stamp first, then earliest arrival (bitwise_not reverses order
    # without overflowing on any 64-bit value).
    rank = F.struct(
        F.col("extracted_at"),
        F.bitwise_not(F.unix_micros("received_at")),
        F.bitwise_not(F.col("snapshot_id")),
    )
    latest = cands.groupBy("coin").agg(F.max_by(F.struct("price_usd", "extracted_at"), rank).alias("_w"))

    def process(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "coin", "_w.price_usd", "_w.extracted_at", F.current_timestamp().alias("updated_at")
        )
        store.merge("latest_prices", updates, ["coin"])

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def stream_daily_summary(spark: SparkSession, store: TableStore, landing: str, checkpoint: str,
                         source: str = DEFAULT_SOURCE, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily summaries maintained from the stream, late rows accepted however old.

    Each micro-batch inserts its first-arriving valid entries into the
    store's silver (the rows already held are the state that decides which
    entry is first), then upserts the summary rows of the (coin, day) pairs it
    touched, recomputed over all held rows of those pairs."""
    shared_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        run_us = _batch_micros(batch)
        if run_us is None:
            return
        with store.transaction():
            result = load_batch(spark, store, batch.drop(BATCH_TS), _batch_name(spark, checkpoint, batch_id), run_us, source,
                                archive=False)
            store.merge("daily_summary", daily_summary_updates(store, result.touched), ["summary_date", "coin"])

    query = (
        snapshot_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)
