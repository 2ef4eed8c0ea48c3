"""Declared schemas of every table.  Nothing is inferred: payload keys are data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(20, 8)
# Exact value of a JSON number as quoted in a payload.
QUOTED = DecimalType(38, 18)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


SNAPSHOTS = _s(
    ("snapshot_id", LongType()),
    ("feed", StringType()),
    ("extracted_at", TimestampType()),
    ("received_at", TimestampType()),
    ("raw_json", StringType()),
)

BRONZE = _s(*[(f.name, f.dataType) for f in SNAPSHOTS.fields], ("loaded_at", TimestampType()))

SILVER = _s(
    ("coin", StringType()),
    ("price_usd", PRICE),
    ("source", StringType()),
    ("extracted_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

WATCHLIST = _s(
    ("coin", StringType()),
    ("vs_currency", StringType()),
    ("added_at", TimestampType()),
)

LATEST_MART = _s(
    ("coin", StringType()),
    ("price_usd", PRICE),
    ("extracted_at", TimestampType()),
    ("updated_at", TimestampType()),
)

CHANGES_MART = _s(
    ("coin", StringType()),
    ("current_price", PRICE),
    ("snapshot_time", TimestampType()),
    ("price_24h_ago", PRICE),
    ("price_7d_ago", PRICE),
    ("price_30d_ago", PRICE),
    ("change_24h_pct", DoubleType()),
    ("change_7d_pct", DoubleType()),
    ("change_30d_pct", DoubleType()),
    ("updated_at", TimestampType()),
)

DAILY_SUMMARY = _s(
    ("summary_date", DateType()),
    ("coin", StringType()),
    ("min_price", PRICE),
    ("max_price", PRICE),
    ("avg_price", PRICE),
    ("volatility", DoubleType()),
    ("records_count", LongType()),
)

METRICS = _s(
    ("coin", StringType()),
    ("avg_price", PRICE),
    ("min_price", PRICE),
    ("max_price", PRICE),
    ("records_count", LongType()),
)

# What a batch adds to: metrics, latest prices and anchors follow from it.
COIN_TOTALS = _s(
    ("coin", StringType()),
    ("price_sum", DecimalType(38, 8)),
    ("min_price", PRICE),
    ("max_price", PRICE),
    ("records_count", LongType()),
    ("first_time", TimestampType()),
    ("last_time", TimestampType()),
    ("last_price", PRICE),
)

ANALYTICS = _s(
    ("coin", StringType()),
    ("price_usd", PRICE),
    ("extracted_at", TimestampType()),
    ("daily_return", DoubleType()),
    ("ma_7", DoubleType()),
    ("ma_30", DoubleType()),
    ("volatility_7", DoubleType()),
    ("volatility_30", DoubleType()),
)

VALIDATION_COUNTS = _s(
    ("snapshot_id", LongType()),
    ("received_at", TimestampType()),
    ("entries", LongType()),
    ("valid", LongType()),
    ("rejected", LongType()),
    ("fatal", BooleanType()),
)

REJECTED = _s(
    ("snapshot_id", LongType()),
    ("coin", StringType()),
    ("reason", StringType()),
    ("received_at", TimestampType()),
)

FATAL = _s(
    ("snapshot_id", LongType()),
    ("feed", StringType()),
    ("extracted_at", TimestampType()),
    ("received_at", TimestampType()),
    ("reason", StringType()),
    ("raw_json", StringType()),
)

# Past prices of one coin per landed file.
HISTORY = _s(
    ("file_id", LongType()),
    ("coin", StringType()),
    ("received_at", TimestampType()),
    ("prices", ArrayType(_s(("priced_at", TimestampType()), ("usd", PRICE)))),
)

# Input tables by name, as landed in a data folder.
TABLES = {
    "snapshots": SNAPSHOTS,
    "quotes": SILVER,
    "watchlist": WATCHLIST,
    "latest_mart": LATEST_MART,
    "changes_mart": CHANGES_MART,
    "daily_mart": DAILY_SUMMARY,
    "history": HISTORY,
}
