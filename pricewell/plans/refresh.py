"""Batch jobs: load landed snapshots through bronze and silver into every
derived table, replay silver from bronze, and the per-batch step shared with
the incremental job.

Each load is a named batch.  Append-only tables receive the batch in its own
folder, computed against the table without that folder, so re-running a
batch (a retry after a crash anywhere in the job) rewrites the same rows
instead of adding them again.  Derived tables are recomputed from silver and
written as new versions; their values depend only on silver, so a retry
reproduces them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.timecols import to_micros, ts_lit, utc_date
from pricewell.operators.marts import (
    coin_totals,
    day_totals,
    latest_of,
    metrics_of,
    rolling_analytics,
    sum_totals,
    summary_of,
)
from pricewell.operators.series import change_columns, search_lookbacks
from pricewell.operators.silver import DEFAULT_SOURCE, history_rows, inserted_rows, stamp_dates, touched_keys
from pricewell.operators.snapshots import parse_snapshots, snapshot_entries, snapshot_status
from pricewell.plans import deltas
from pricewell.session import configure, shared_dir
from pricewell.sources.store import TableStore
from pricewell.sources.tables import materialize


@dataclass
class BatchResult:
    batch: str
    inserted: DataFrame
    touched: DataFrame
    repeated: bool  # whether the batch was in silver before: a retry


def _ts(run_ts) -> Column:
    return run_ts if isinstance(run_ts, Column) else ts_lit(run_ts)


def seed_store(store: TableStore, quotes: str | None = None, latest_mart: DataFrame | None = None,
               changes_mart: DataFrame | None = None, daily_mart: DataFrame | None = None) -> None:
    """Start ``store`` from existing tables: silver Parquet data at the path
    ``quotes`` is adopted in place; the upserted marts are copied in."""
    with store.transaction():
        if quotes is not None:
            store.attach("silver", quotes)
        if latest_mart is not None:
            store.replace("latest_prices", latest_mart)
        if changes_mart is not None:
            store.replace("price_changes", changes_mart)
        if daily_mart is not None:
            store.replace("daily_summary", daily_mart)


def load_batch(spark: SparkSession, store: TableStore, snapshots: DataFrame, batch: str, run_ts,
               source: str = DEFAULT_SOURCE, archive: bool = True) -> BatchResult:
    """Archive, validate and insert one batch of landed snapshots.

    Writes bronze (every landed row with its load time), silver inserts,
    the quarantine of rejected entries, fatal snapshots with their raw text,
    and per-snapshot validation counts (with ``archive=False`` only silver
    is written).  Returns the inserted rows and the (coin, day) pairs the
    batch touches, both materialised.
    """
    configure(spark)
    shared_dir(spark)
    with store.transaction():
        stamp = _ts(run_ts)
        # Parsed once and checkpointed: silver, quarantine, counts and touched
        # keys all read it.
        parsed = parse_snapshots(snapshots).checkpoint()
        if archive:
            store.write_batch("bronze", snapshots.withColumn("loaded_at", stamp), batch, "received_at")
            _write_quarantine(store, snapshots, parsed, batch)

        # Only the months the batch's stamps fall in can hold its keys; the list
        # is bounded by the calendar and prunes silver's month folders.
        months = [r[0] for r in stamp_dates(parsed, stamp).select(F.date_format("_date", "yyyy-MM")).distinct().collect()]
        before = store.read("silver", exclude_batch=batch, months=months, month_of="extracted_at")
        repeated = store.holds_batch("silver", batch)
        store.write_batch("silver", inserted_rows(None, before, stamp, source, parsed=parsed), batch, "extracted_at")
        # The written batch is the materialised insert set.
        inserted = store.read_batch("silver", batch)
        touched = touched_keys(None, stamp, parsed=parsed)
        return BatchResult(batch, inserted, touched, repeated)


def quarantine_batch(spark: SparkSession, store: TableStore, snapshots: DataFrame, batch: str) -> None:
    """Write only the quarantine of one batch: rejected entries, fatal
    snapshots with their raw text, and per-snapshot validation counts."""
    configure(spark)
    with store.transaction():
        parsed = parse_snapshots(snapshots).checkpoint()
        _write_quarantine(store, snapshots, parsed, batch)


def _write_quarantine(store: TableStore, snapshots: DataFrame, parsed: DataFrame, batch: str) -> None:
    entries = snapshot_entries(parsed)
    status = snapshot_status(parsed)

    rejected = entries.filter(~F.col("valid")).select("snapshot_id", "coin", "reason", "received_at")
    store.write_batch("rejected_entries", rejected, batch, "received_at")
    fatal = status.filter(F.col("fatal_reason").isNotNull()).select(
        "snapshot_id", "feed", "extracted_at", "received_at", F.col("fatal_reason").alias("reason"),
        F.col("fatal_json").alias("raw_json"),
    )
    store.write_batch("fatal_snapshots", fatal, batch, "received_at")
    counts = status.select(
        "snapshot_id",
        "received_at",
        F.col("n_entries").alias("entries"),
        F.col("n_valid").alias("valid"),
        (F.col("n_entries") - F.col("n_valid")).alias("rejected"),
        F.col("fatal_reason").isNotNull().alias("fatal"),
    )
    store.write_batch("validation_counts", counts, batch, "received_at")


def rebuild_derived(store: TableStore, run_ts) -> None:
    """Rebuild all five derived tables from the whole of silver.

    The two marts and the daily summary are upserted (keys missing from
    silver stay); metrics are replaced; rolling analytics are replaced unless
    silver is empty, in which case the old rows stay.

    One pass over silver gives totals per coin and day, from which the daily
    summary, latest prices and metrics follow.  Lookbacks read only as far back
    as they must; rolling analytics read all rows.
    """
    with store.transaction():
        silver = store.read("silver")
        days = materialize(day_totals(silver), "day-totals")
        store.merge("daily_summary", summary_of(days), ["summary_date", "coin"])
        store.replace("totals", sum_totals(days))
        totals = store.read("totals")
        store.merge("latest_prices", latest_of(totals).withColumn("updated_at", _ts(run_ts)), ["coin"])
        store.merge("price_changes", changes_of(store, totals, run_ts), ["coin"])
        store.replace("metrics", metrics_of(totals))
        if not silver.isEmpty():
            store.replace("analytics", rolling_analytics(silver))


def daily_summary_updates(store: TableStore, touched: DataFrame) -> DataFrame:
    """Daily summary rows of the touched (coin, summary_date) pairs over the
    store's silver.  Only silver's folders for the touched months are read;
    the month list is bounded by the calendar."""
    months = [r[0] for r in touched.select(F.date_format("summary_date", "yyyy-MM")).distinct().collect()]
    days = store.read("silver", months=months, month_of="extracted_at")
    return deltas.daily_summary_delta(days, touched)


def derived_built(store: TableStore) -> bool:
    """Whether the derived tables were ever built in ``store`` (every build
    writes a metrics version, even over empty silver)."""
    return store.current_version("metrics") > 0


def update_totals(store: TableStore, result: BatchResult) -> None:
    """Add a batch's inserted rows to the stored totals of their coins.

    Silver itself is read only if there are no totals yet, or if the batch was
    loaded before, so that its rows are counted already."""
    if result.repeated or not store.current_version("totals"):
        store.replace("totals", coin_totals(store.read("silver")))
        return
    more = coin_totals(result.inserted)
    held = store.read("totals").join(more.select("coin"), "coin", "left_semi")
    store.merge("totals", sum_totals(held.unionByName(more)), ["coin"])


def silver_between(store: TableStore, start: int, end: int) -> DataFrame:
    """Silver's rows from ``start`` up to but not including ``end``, in
    microseconds; only the folders of those months are read."""
    at = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)
    last = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=end)
    months = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(at.year * 12 + at.month - 1, last.year * 12 + last.month)]
    rows = store.read("silver", months=months, month_of="extracted_at")
    return rows.filter((F.col("extracted_at") >= ts_lit(start)) & (F.col("extracted_at") < ts_lit(end)))


def changes_of(store: TableStore, totals: DataFrame, run_ts) -> DataFrame:
    """Rows of the price-change table for the coins in ``totals``.

    Totals say where each coin's lookbacks start and how far back its rows go,
    so recent matches need only recent months of silver."""
    anchors = totals.select("coin", F.col("last_price").alias("current_price"), F.col("last_time").alias("snapshot_time"), "first_time")
    found = search_lookbacks(anchors, lambda start, end: silver_between(store, start, end))
    return change_columns(found).withColumn("updated_at", _ts(run_ts))


def apply_deltas(store: TableStore, result: BatchResult, run_ts) -> None:
    """Bring the derived tables up to date after one batch.  Equal to
    ``rebuild_derived`` over the same silver.

    Metrics, latest prices and the start of each lookback follow from the totals
    per coin."""
    with store.transaction():
        update_totals(store, result)
        coins = result.touched.select("coin").distinct()
        totals = store.read("totals").join(coins, "coin", "left_semi")
        stamp = _ts(run_ts)
        store.merge("latest_prices", latest_of(totals).withColumn("updated_at", stamp), ["coin"])
        store.merge("metrics", metrics_of(totals), ["coin"])
        store.merge("price_changes", changes_of(store, totals, run_ts), ["coin"])
        store.merge("daily_summary", daily_summary_updates(store, result.touched), ["summary_date", "coin"])
        store.merge("analytics", deltas.rolling_delta(store.read("silver"), result.inserted), ["coin", "extracted_at"])


def replay_period(store: TableStore, bronze: DataFrame, start, end, run_ts, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Repair silver from ``start`` up to but not including ``end`` from the
    bronze archive, and bring the derived tables in line.  Returns silver.

    Rows outside the period stay as they are, so silver may reach further
    back than the archive.  Inside it only what the archive supplies is left:
    the first valid entry per coin and stamp.  A snapshot counts by its stamp,
    however late it arrived; without a stamp it takes no part.  Repeating a
    repair changes nothing but load times.
    """
    configure(store.spark)
    period = (F.col("extracted_at") >= ts_lit(start)) & (F.col("extracted_at") < ts_lit(end))
    first, last = utc_date(ts_lit(start)), utc_date(ts_lit(to_micros(end) - 1))
    with store.transaction():
        store.void("silver", "extracted_at", start, end)
        # Nothing is held in the period any more.
        rows = inserted_rows(bronze.filter(period), store.read("silver").limit(0), run_ts, source)
        store.write_batch("silver", rows, f"replay-{uuid.uuid4().hex}", "extracted_at")
        # A day may have lost its last row, which an upsert would not show.
        store.replace("daily_summary", store.read("daily_summary").filter(~F.col("summary_date").between(first, last)))
        rebuild_derived(store, run_ts)
    return store.read("silver")


def load_history(store: TableStore, history: DataFrame, batch: str, run_ts, source: str = "backfill-import") -> DataFrame:
    """Load files of past prices into silver and bring the derived tables in
    line with it.  Returns silver; loading the same files again adds nothing."""
    configure(store.spark)
    shared_dir(store.spark)
    with store.transaction():
        repeated = store.holds_batch("silver", batch)
        # Only the months of the files' own times can hold their keys.
        times = history.select(F.explode("prices.priced_at").alias("priced_at")).where("priced_at is not null")
        months = [r[0] for r in times.select(F.date_format(utc_date("priced_at"), "yyyy-MM")).distinct().collect()]
        before = store.read("silver", exclude_batch=batch, months=months, month_of="extracted_at")
        store.write_batch("silver", history_rows(history, before, run_ts, source), batch, "extracted_at")
        if derived_built(store):
            inserted = store.read_batch("silver", batch)
            touched = inserted.select("coin", utc_date("extracted_at").alias("summary_date")).distinct()
            apply_deltas(store, BatchResult(batch, inserted, touched, repeated), run_ts)
        else:
            rebuild_derived(store, run_ts)
    return store.read("silver")


def medallion_refresh(spark: SparkSession, store: TableStore, snapshots: DataFrame, run_ts,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """The full batch run: snapshots to bronze, to silver, then all five derived
    tables rebuilt from the new silver.  Returns silver after the run."""
    batch = f"run-{uuid.uuid4().hex}"
    with store.transaction():
        load_batch(spark, store, snapshots, batch, run_ts, source)
        rebuild_derived(store, run_ts)
    return store.read("silver")


def bronze_replay(spark: SparkSession, bronze: DataFrame, store: TableStore, run_ts,
                  source: str = DEFAULT_SOURCE) -> DataFrame:
    """Rebuild silver, and from it every derived table, from bronze alone.

    ``store`` should be empty (a lost or corrupted silver is restored into a
    new location).  Bronze rows already carry the envelope, so they are
    loaded as one batch without archiving them again."""
    configure(spark)
    shared_dir(spark)
    stamp = _ts(run_ts)
    with store.transaction():
        empty = store.read("silver")
        silver = inserted_rows(bronze, empty, stamp, source)
        store.write_batch("silver", silver, "replay", "extracted_at")
        rebuild_derived(store, run_ts)
    return store.read("silver")
