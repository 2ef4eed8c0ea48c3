"""Ready-to-run jobs and reports: each function takes a Spark session and a
folder holding the input tables (``snapshots``, ``quotes``, ``watchlist``,
``latest_mart``, ``changes_mart``, ``daily_mart``, ``history`` as ``<name>.parquet``) and returns a
DataFrame.  Parameters take the defaults below; call the operators directly
to choose others.

Jobs that write tables (archive, silver, marts, streams) write into a fresh
table store under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.timecols import ts_lit
from pricewell.operators import marts, reports, series, silver, snapshots as snap
from pricewell.plans import deltas, refresh
from pricewell.session import configure, new_run_dir
from pricewell.sources.store import TableStore
from pricewell.sources.tables import read_table, table_path
from pricewell.streaming import jobs

# Defaults for the entry points.  RUN_TS is the load time of a run (it also
# stamps snapshots that arrived without one); AT is a point in the history.
RUN_TS = "2025-01-01T00:00:00"
SOURCE = "pricefeed"
AT = "2024-12-15T00:00:00"
STALE_AS_OF = "2024-12-21T00:00:00"
RESUME_AT = "2024-12-20T00:00:00"
REPAIR = ("2024-12-10T00:00:00", "2024-12-15T00:00:00")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _store(spark: SparkSession, name: str) -> TableStore:
    configure(spark)
    return TableStore(spark, new_run_dir(spark, name))


# -- sources and sinks -------------------------------------------------------

def ingest_snapshots(spark, folder):
    """Landed envelopes read with their declared schema; payload text untouched."""
    return snap.ingest(_t(spark, folder, "snapshots"))


def bronze_archive(spark, folder):
    """Append every landed envelope to bronze with the run's load time."""
    store = _store(spark, "bronze_archive")
    rows = _t(spark, folder, "snapshots").withColumn("loaded_at", ts_lit(RUN_TS))
    store.write_batch("bronze", rows, "run-1", "received_at")
    return store.read("bronze")


def silver_load(spark, folder):
    """Load landed snapshots into silver (first write wins) and return silver."""
    store = _store(spark, "silver_load")
    refresh.seed_store(store, quotes=table_path(folder, "quotes"))
    refresh.load_batch(spark, store, _t(spark, folder, "snapshots"), "run-1", RUN_TS, SOURCE)
    return store.read("silver")


def insert_if_absent(spark, folder):
    """The silver rows one load of the landed snapshots adds."""
    return silver.inserted_rows(_t(spark, folder, "snapshots"), _t(spark, folder, "quotes"), RUN_TS, SOURCE)


def latest_prices_build(spark, folder):
    """Upsert the newest silver price per coin into the latest-price mart."""
    store = _store(spark, "latest_prices_build")
    refresh.seed_store(store, latest_mart=_t(spark, folder, "latest_mart"))
    updates = marts.latest_prices(_t(spark, folder, "quotes"), RUN_TS)
    store.merge("latest_prices", updates, ["coin"])
    return store.read("latest_prices")


def daily_summary_build(spark, folder):
    """Upsert the per-day, per-coin summary of silver into the daily summary table."""
    store = _store(spark, "daily_summary_build")
    rows = marts.daily_summary(_t(spark, folder, "quotes"))
    store.merge("daily_summary", rows, ["summary_date", "coin"])
    return store.read("daily_summary")


def price_changes_build(spark, folder):
    """Upsert latest prices with 24h/7d/30d as-of lookbacks into the change mart."""
    store = _store(spark, "price_changes_build")
    refresh.seed_store(store, changes_mart=_t(spark, folder, "changes_mart"))
    updates = marts.price_change_rows(_t(spark, folder, "quotes"), RUN_TS)
    store.merge("price_changes", updates, ["coin"])
    return store.read("price_changes")


def coin_metrics_refresh(spark, folder):
    """Replace the metrics table with all-history per-coin statistics."""
    store = _store(spark, "coin_metrics_refresh")
    store.replace("metrics", marts.coin_metrics(_t(spark, folder, "quotes")))
    return store.read("metrics")


def rolling_analytics_refresh(spark, folder):
    """Replace the rolling analytics table (returns, moving averages, volatility)."""
    store = _store(spark, "rolling_analytics_refresh")
    quotes = _t(spark, folder, "quotes")
    if not quotes.isEmpty():
        store.replace("analytics", marts.rolling_analytics(quotes))
    return store.read("analytics")


def medallion_refresh(spark, folder):
    """Full batch run from landed snapshots to all derived tables; returns silver."""
    store = _store(spark, "medallion_refresh")
    refresh.seed_store(store, table_path(folder, "quotes"), _t(spark, folder, "latest_mart"),
                       _t(spark, folder, "changes_mart"))
    return refresh.medallion_refresh(spark, store, _t(spark, folder, "snapshots"), RUN_TS, SOURCE)


def resumed_refresh(spark, folder):
    """Two full runs on tables that persist, the second for what landed since
    the first; returns the stored daily summary.  Each step opens the tables
    anew and knows only where they are."""
    root = new_run_dir(spark, "resumed_refresh")
    refresh.seed_store(TableStore(spark, root), table_path(folder, "quotes"), _t(spark, folder, "latest_mart"),
                       _t(spark, folder, "changes_mart"), _t(spark, folder, "daily_mart"))
    landed = _t(spark, folder, "snapshots")
    first = F.col("received_at") < ts_lit(RESUME_AT)
    for part in (landed.filter(first), landed.filter(~first)):
        refresh.medallion_refresh(spark, TableStore(spark, root), part, RUN_TS, SOURCE)
    return TableStore(spark, root).read("daily_summary")


def bronze_replay(spark, folder):
    """Rebuild silver and the derived tables from the bronze archive alone."""
    archive = _store(spark, "bronze_replay_archive")
    archive.write_batch("bronze", _t(spark, folder, "snapshots").withColumn("loaded_at", ts_lit(RUN_TS)),
                        "run-1", "received_at")
    restored = _store(spark, "bronze_replay")
    return refresh.bronze_replay(spark, archive.read("bronze"), restored, RUN_TS, SOURCE)


def replay_period(spark, folder):
    """Repair five days of silver from the archived snapshots; returns silver."""
    store = _store(spark, "replay_period")
    refresh.seed_store(store, table_path(folder, "quotes"))
    return refresh.replay_period(store, _t(spark, folder, "snapshots"), *REPAIR, RUN_TS, SOURCE)


def history_backfill(spark, folder):
    """Load files of past prices into silver and refresh the derived tables; returns silver."""
    store = _store(spark, "history_backfill")
    refresh.seed_store(store, table_path(folder, "quotes"), _t(spark, folder, "latest_mart"),
                       _t(spark, folder, "changes_mart"))
    return refresh.load_history(store, _t(spark, folder, "history"), "backfill-1", RUN_TS)


# -- streaming ---------------------------------------------------------------

def _landing(folder: str) -> str:
    # A pattern, so that the stream reads the landed table whether it is one
    # file or a folder of files.
    return table_path(folder, "snapshots") + "*"


def incremental_refresh(spark, folder):
    """Stream newly landed snapshots through every table; returns silver after draining."""
    store = _store(spark, "incremental_refresh")
    refresh.seed_store(store, table_path(folder, "quotes"), _t(spark, folder, "latest_mart"),
                       _t(spark, folder, "changes_mart"))
    jobs.incremental_refresh(spark, store, _landing(folder), os.path.join(store.root, "_checkpoint"), SOURCE)
    return store.read("silver")


def stream_bronze_append(spark, folder):
    """Archive landed snapshots continuously, each delivered row exactly once."""
    store = _store(spark, "stream_bronze_append")
    out = os.path.join(store.root, "bronze")
    jobs.stream_bronze_append(spark, _landing(folder), out, os.path.join(store.root, "_checkpoint"))
    return spark.read.parquet(out)


def stream_latest_prices(spark, folder):
    """Latest valid price per coin maintained from the snapshot stream."""
    store = _store(spark, "stream_latest_prices")
    jobs.stream_latest_prices(spark, store, _landing(folder), os.path.join(store.root, "_checkpoint"))
    return store.read("latest_prices").select("coin", "price_usd", "extracted_at")


def stream_daily_summary(spark, folder):
    """Daily summaries maintained from the snapshot stream."""
    store = _store(spark, "stream_daily_summary")
    jobs.stream_daily_summary(spark, store, _landing(folder), os.path.join(store.root, "_checkpoint"), SOURCE)
    return store.read("daily_summary")


def stream_validation_counts(spark, folder):
    """Per-snapshot validation counts from the stream, once per snapshot."""
    store = _store(spark, "stream_validation_counts")
    out = os.path.join(store.root, "validation_counts")
    jobs.stream_validation_counts(spark, _landing(folder), out, os.path.join(store.root, "_checkpoint"))
    return spark.read.parquet(out)


# -- consumer queries --------------------------------------------------------

def price_ranking(spark, folder):
    """All coins' latest prices, highest first."""
    return marts.price_ranking(_t(spark, folder, "quotes"))


def recent_daily_history(spark, folder):
    """The newest 30 daily summary rows of the busiest feed's coin."""
    return marts.recent_daily_history(_t(spark, folder, "quotes"), "vorantium", 30)


def top_movers(spark, folder):
    """The ten largest 24-hour percent changes."""
    return marts.top_movers(_t(spark, folder, "quotes"), 10)


def bottom_movers(spark, folder):
    """The ten most negative 24-hour percent changes."""
    return marts.bottom_movers(_t(spark, folder, "quotes"), 10)


def volatility_ranking(spark, folder):
    """Top ten coins by 30-row volatility relative to the 30-row moving average."""
    return marts.volatility_ranking(_t(spark, folder, "quotes"), 10)


def mart_price_ranking(spark, folder):
    """The stored latest-price mart, highest price first."""
    return marts.rank_prices(_t(spark, folder, "latest_mart"))


def mart_daily_history(spark, folder):
    """The newest 30 stored daily summary rows of the busiest feed's coin."""
    return marts.newest_days(_t(spark, folder, "daily_mart"), "vorantium", 30)


def mart_top_movers(spark, folder):
    """The ten largest 24-hour percent changes in the stored price-change mart."""
    return marts.largest_changes(_t(spark, folder, "changes_mart"), 10)


# -- ingest and quality ------------------------------------------------------

def flatten_snapshot(spark, folder):
    """One row per coin entry of each payload, with its price and value kind."""
    return snap.flatten_snapshot(_t(spark, folder, "snapshots"))


def select_watchlist(spark, folder):
    """Snapshot entries of watch-listed coins priced in USD."""
    return snap.select_watchlist(_t(spark, folder, "snapshots"), _t(spark, folder, "watchlist"), "usd")


def rejected_rows(spark, folder):
    """Quarantine invalid entries with their reason; returns the quarantine."""
    store = _store(spark, "rejected_rows")
    refresh.quarantine_batch(spark, store, _t(spark, folder, "snapshots"), "run-1")
    return store.read("rejected_entries").select("snapshot_id", "coin", "reason")


def fatal_snapshots(spark, folder):
    """Quarantine snapshots that must load nothing, raw text kept; returns them."""
    store = _store(spark, "fatal_snapshots")
    refresh.quarantine_batch(spark, store, _t(spark, folder, "snapshots"), "run-1")
    return store.read("fatal_snapshots").select("snapshot_id", "feed", "extracted_at", "reason")


def quarantine_summary(spark, folder):
    """Quarantine what fails validation, then count it per day and reason."""
    store = _store(spark, "quarantine_summary")
    refresh.quarantine_batch(spark, store, _t(spark, folder, "snapshots"), "run-1")
    return reports.quarantine_summary(store.read("rejected_entries"), store.read("fatal_snapshots"))


def validation_counts(spark, folder):
    """Per snapshot: entries, valid, rejected, fatal."""
    return snap.validation_counts(_t(spark, folder, "snapshots"))


def silver_key_audit(spark, folder):
    """Broken silver promises: NULL fields, non-positive prices, repeated keys."""
    return silver.silver_key_audit(_t(spark, folder, "quotes"))


def touched_keys(spark, folder):
    """(coin, day) pairs an incoming batch touches."""
    return silver.touched_keys(_t(spark, folder, "snapshots"), RUN_TS)


def redelivery_conflicts(spark, folder):
    """Incoming prices that lose to a held key but carry a different value."""
    return silver.redelivery_conflicts(_t(spark, folder, "snapshots"), _t(spark, folder, "quotes"), RUN_TS)


def duplicate_snapshots(spark, folder):
    """Repeated deliveries of the same feed and stamp."""
    return snap.duplicate_snapshots(_t(spark, folder, "snapshots"))


def feed_health_daily(spark, folder):
    """Daily delivery and validation health per feed."""
    return snap.feed_health_daily(_t(spark, folder, "snapshots"))


def late_arrivals(spark, folder):
    """Per event day: silver rows loaded more than an hour late."""
    return reports.late_arrivals(_t(spark, folder, "quotes"), 1)


def silver_partition_stats(spark, folder):
    """Per UTC month of silver: rows, coins and rows loaded over an hour late."""
    return reports.silver_partition_stats(_t(spark, folder, "quotes"), 1)


# -- silver analysis ---------------------------------------------------------

def stale_series(spark, folder):
    """Coins with no row in the 24 hours before the reference time."""
    return series.stale_series(_t(spark, folder, "quotes"), STALE_AS_OF, 24)


def fetch_gaps(spark, folder):
    """Holes of 24 hours or more in each coin's history."""
    return reports.fetch_gaps(_t(spark, folder, "quotes"), 24)


def coin_coverage(spark, folder):
    """Per coin: first and last observation, rows and active days."""
    return reports.coin_coverage(_t(spark, folder, "quotes"))


def market_daily_breadth(spark, folder):
    """Per day: coins whose daily mean rose, fell or stayed flat."""
    return reports.market_daily_breadth(_t(spark, folder, "quotes"))


def daily_close_change(spark, folder):
    """Per coin and day: close price and change from the previous day with data."""
    return reports.daily_close_change(_t(spark, folder, "quotes"))


def drawdown_from_peak(spark, folder):
    """Per coin: all-time high, latest price and drawdown."""
    return reports.drawdown_from_peak(_t(spark, folder, "quotes"))


def price_at_time(spark, folder):
    """Every coin's last known price at the reference instant."""
    return series.price_at_time(_t(spark, folder, "quotes"), AT)


def changes_at_time(spark, folder):
    """The change table as computed at the reference instant."""
    return series.changes_at_time(_t(spark, folder, "quotes"), AT)


def asof_price_grid(spark, folder):
    """Every coin on a 12-hour grid from 2023-01-01, last price carried forward."""
    return reports.asof_price_grid(_t(spark, folder, "quotes"), 12, "2023-01-01T00:00:00")


def bucket_summary(spark, folder):
    """Hourly min/max/mean/volatility/count bars."""
    return marts.bucket_summary(_t(spark, folder, "quotes"), 1)


def moving_average_days(spark, folder):
    """Per row: moving statistics over the trailing 7 and 30 days of time."""
    return reports.moving_average_days(_t(spark, folder, "quotes"))


def cross_rates(spark, folder):
    """Every silver price in units of the busiest feed's coin."""
    return reports.cross_rates(_t(spark, folder, "quotes"), "vorantium")


def benchmark_beta(spark, folder):
    """Beta and correlation of each coin's daily returns to the busiest feed's coin."""
    return reports.benchmark_beta(_t(spark, folder, "quotes"), "vorantium")


def watchlist_coverage(spark, folder):
    """Listed coins without data and coins with data nobody listed."""
    return reports.watchlist_coverage(_t(spark, folder, "watchlist"), _t(spark, folder, "quotes"), "usd")


def latest_mart_drift(spark, folder):
    """Coins where the stored latest-price mart disagrees with silver."""
    return reports.latest_mart_drift(_t(spark, folder, "latest_mart"), _t(spark, folder, "quotes"))


def changes_mart_drift(spark, folder):
    """Coins where the stored change mart disagrees with changes recomputed from silver."""
    return reports.changes_mart_drift(_t(spark, folder, "changes_mart"), _t(spark, folder, "quotes"))


def price_spikes(spark, folder):
    """Rows that moved by half or more from the coin's previous row."""
    return reports.price_spikes(_t(spark, folder, "quotes"), 0.5)


def coin_id_collisions(spark, folder):
    """Coin ids that differ only by case, white space or Unicode form."""
    return reports.coin_id_collisions(_t(spark, folder, "quotes"))


def approx_distinct_coins_daily(spark, folder):
    """Approximate distinct coins per day."""
    return reports.approx_distinct_coins_daily(_t(spark, folder, "quotes"))


def approx_return_quantiles(spark, folder):
    """Approximate 1st/50th/99th percentiles of each coin's returns."""
    return reports.approx_return_quantiles(_t(spark, folder, "quotes"))


def lookback_prices(spark, folder):
    """As-of lookbacks of 1 hour, 1 day, 1 week, 30 days and 1 year."""
    return series.lookback_prices(_t(spark, folder, "quotes"), (1, 24, 168, 720, 8760))


def daily_summary_delta(spark, folder):
    """After loading the landed batch: the daily summary rows to upsert."""
    store = _store(spark, "daily_summary_delta")
    refresh.seed_store(store, quotes=table_path(folder, "quotes"))
    result = refresh.load_batch(spark, store, _t(spark, folder, "snapshots"), "run-1", RUN_TS, SOURCE)
    delta = refresh.daily_summary_updates(store, result.touched)
    store.merge("daily_summary", delta, ["summary_date", "coin"])
    return delta


def rolling_analytics_delta(spark, folder):
    """After loading the landed batch: the rolling analytics rows that change."""
    store = _store(spark, "rolling_analytics_delta")
    refresh.seed_store(store, quotes=table_path(folder, "quotes"))
    result = refresh.load_batch(spark, store, _t(spark, folder, "snapshots"), "run-1", RUN_TS, SOURCE)
    delta = deltas.rolling_delta(store.read("silver"), result.inserted)
    store.merge("analytics", delta, ["coin", "extracted_at"])
    return delta
