"""Landed snapshot envelopes: parsing, flattening and validation reports.

Each envelope row is parsed exactly once, row by row, into compact typed
columns (see ``pricewell.functions.payload``).  Snapshot-level facts, such as
whether the snapshot is fatal, are computed from the entry array on the same
row with higher-order functions, so no shuffle is needed to relate entries to
their snapshot.  Envelopes that landed more than once are exact copies with
the same ``snapshot_id``; they are collapsed only after parsing, on compact
rows, with a hash aggregate that combines copies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions import payload as P
from pricewell.functions.timecols import hours_between, utc_date
from pricewell.session import configure

ENVELOPE = ["snapshot_id", "feed", "extracted_at", "received_at"]


def parse_snapshots(snapshots: DataFrame, currency: str = "usd", extra: Sequence[str] = ()) -> DataFrame:
    """One row per landed row: envelope columns, ``payload_kind``, ``entries``
    (array of entry structs), ``n_entries``, ``n_valid`` and ``fatal_reason``.
    Columns named in ``extra`` are carried along unchanged."""
    # Repeated keys must parse (last occurrence wins) and days are UTC; the
    # setting is read when the expressions are analysed, so apply it first.
    configure(snapshots.sparkSession)
    keep = [*ENVELOPE, *extra]
    parsed = snapshots.select(*keep, "raw_json", P.one_value(F.col("raw_json")).alias("_v"))
    objects = parsed.select(*keep, "raw_json", "_v", P.as_object(F.col("_v")).alias("_obj"))
    typed = objects.select(
        *keep,
        "raw_json",
        P.payload_kind(F.col("_v"), F.col("_obj")).alias("payload_kind"),
        F.coalesce(P.entries(F.col("_obj"), currency), F.array()).alias("entries"),
    )
    fatal = P.snapshot_fatal_reason(F.col("payload_kind"), F.col("entries"))
    return typed.select(
        *keep,
        "payload_kind",
        "entries",
        F.size("entries").cast("long").alias("n_entries"),
        F.size(F.filter("entries", lambda e: e["valid"])).cast("long").alias("n_valid"),
        fatal.alias("fatal_reason"),
        # The raw text travels on only for fatal snapshots, which are
        # quarantined whole.
        F.when(fatal.isNotNull(), F.col("raw_json")).alias("fatal_json"),
    )


def snapshot_status(parsed: DataFrame) -> DataFrame:
    """One row per distinct snapshot: envelope, payload kind, counts and fatal reason."""
    return parsed.select(
        *ENVELOPE, "payload_kind", "n_entries", "n_valid", "fatal_reason", "fatal_json"
    ).distinct()


def snapshot_entries(parsed: DataFrame) -> DataFrame:
    """One row per distinct (snapshot_id, coin) entry with its snapshot's envelope."""
    return (
        parsed.select(*ENVELOPE, "fatal_reason", F.explode("entries").alias("e"))
        .select(*ENVELOPE, "fatal_reason", "e.*")
        .distinct()
    )


def ingest(snapshots: DataFrame) -> DataFrame:
    """Envelopes exactly as landed: one output row per input row, text untouched."""
    return snapshots.select(*ENVELOPE, "raw_json")


def flatten_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per distinct top-level key of each object payload, with the
    quoted price (exact decimal) and the kind of value found."""
    ents = snapshot_entries(parse_snapshots(snapshots))
    return ents.select("snapshot_id", "coin", "price", F.col("kind").alias("price_kind"))


def listed_coins(watchlist: DataFrame, currency: str = "usd") -> DataFrame:
    """Distinct coins requested in ``currency`` (exact match; NULL never matches)."""
    return watchlist.filter(F.col("vs_currency") == F.lit(currency)).select("coin").distinct()


def select_watchlist(snapshots: DataFrame, watchlist: DataFrame, currency: str = "usd") -> DataFrame:
    """Entries of listed coins, priced by the member named after ``currency``.

    The watchlist is reduced to distinct coin ids first, which is bounded by
    the number of series and small next to the snapshot stream; the join is a
    plain equi-join that adaptive execution turns into a broadcast when the
    list is small."""
    ents = snapshot_entries(parse_snapshots(snapshots, currency))
    return ents.join(listed_coins(watchlist, currency), "coin", "left_semi").select(
        "snapshot_id", "coin", "price"
    )


def rejected_rows(snapshots: DataFrame) -> DataFrame:
    """Every entry that fails row validation, with the first applicable reason."""
    ents = snapshot_entries(parse_snapshots(snapshots))
    return ents.filter(~F.col("valid")).select("snapshot_id", "coin", "reason")


def fatal_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots that must load nothing, with the first applicable reason."""
    status = snapshot_status(parse_snapshots(snapshots))
    return status.filter(F.col("fatal_reason").isNotNull()).select(
        "snapshot_id", "feed", "extracted_at", F.col("fatal_reason").alias("reason")
    )


def validation_counts(snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot: entries, valid, rejected and whether it is fatal."""
    return counts_from_status(snapshot_status(parse_snapshots(snapshots)))


def counts_from_status(status: DataFrame) -> DataFrame:
    return status.select(
        "snapshot_id",
        F.col("n_entries").alias("entries"),
        F.col("n_valid").alias("valid"),
        (F.col("n_entries") - F.col("n_valid")).alias("rejected"),
        F.col("fatal_reason").isNotNull().alias("fatal"),
    )


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Groups of landed rows sharing (feed, extracted_at): retries and re-landed files."""
    return (
        snapshots.filter(F.col("extracted_at").isNotNull())
        .groupBy("feed", "extracted_at")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("snapshot_id").alias("distinct_ids"),
            F.count_distinct(F.xxhash64("raw_json"), F.sha2("raw_json", 256)).alias("distinct_payloads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def feed_health_daily(snapshots: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per feed and UTC day of arrival: deliveries, repeats, fatal and empty
    payloads, valid and rejected entries, and late arrivals."""
    rows = snapshots.groupBy("feed", utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    status = snapshot_status(parse_snapshots(snapshots))
    late = F.col("extracted_at").isNotNull() & (
        hours_between("received_at", "extracted_at") > F.lit(float(late_after_hours))
    )
    per_snapshot = status.groupBy("feed", utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("fatal_reason").isNotNull()).alias("fatal"),
        F.count_if(F.col("payload_kind") == "empty").alias("empty"),
        F.sum("n_valid").alias("valid_entries"),
        F.sum(F.col("n_entries") - F.col("n_valid")).alias("rejected_entries"),
        F.count_if(late).alias("late"),
    )
    return per_snapshot.join(rows, ["feed", "received_date"]).select(
        "feed",
        "received_date",
        "snapshots",
        (F.col("_rows") - F.col("snapshots")).alias("repeated_rows"),
        "fatal",
        "empty",
        F.coalesce("valid_entries", F.lit(0)).cast("long").alias("valid_entries"),
        F.coalesce("rejected_entries", F.lit(0)).cast("long").alias("rejected_entries"),
        "late",
    )
