"""Derived tables built from silver, and the consumer queries over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.numeric import exact_mean, sample_stddev
from pricewell.functions.timecols import floor_time, hours_to_micros, ts_lit, utc_date
from pricewell.operators.ordering import with_positions
from pricewell.operators.series import latest_rows, price_changes
from pricewell.operators.windows import DEFAULT_ROWS_PER_SPLIT, trailing_row_stats

SUMMARY_COLS = ["min_price", "max_price", "avg_price", "volatility", "records_count"]
ROWS_PER_TASK = 2_000_000


def _summary_aggs(price: str = "price_usd") -> list[Column]:
    return [
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(price).alias("_sum"),
        sample_stddev(price).alias("volatility"),
        F.count(price).alias("records_count"),
    ]


def _finish_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "min_price",
        "max_price",
        exact_mean("_sum", "records_count").alias("avg_price"),
        "volatility",
        "records_count",
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per UTC day and coin: min, max, exact mean (8 places), sample standard
    deviation (0 for one row) and row count.  Days without rows are absent."""
    grouped = silver.groupBy(utc_date("extracted_at").alias("summary_date"), "coin").agg(*_summary_aggs())
    return _finish_summary(grouped, ["summary_date", "coin"])


def bucket_summary(silver: DataFrame, bucket_hours: float = 1, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The daily summary over fixed-length buckets counted from the epoch.

    Short buckets hold few rows each, so summing up before the shuffle would
    keep nearly every row of a large file in one task's memory.  The rows are
    counted first, and dealt to tasks of about ``rows_per_task``.
    """
    start = floor_time("extracted_at", hours_to_micros(bucket_hours))
    rows = silver.select("coin", start.alias("bucket_start"), "price_usd")
    tasks = -(-silver.count() // rows_per_task)
    if tasks > 1:
        tasks = max(tasks, silver.sparkSession.sparkContext.defaultParallelism)
        rows = rows.repartition(tasks, "coin", "bucket_start")
    return _finish_summary(rows.groupBy("coin", "bucket_start").agg(*_summary_aggs()), ["coin", "bucket_start"])


def _totals() -> list[Column]:
    return [
        F.sum("price_usd").cast("decimal(38,8)").alias("price_sum"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.count("price_usd").alias("records_count"),
        F.min("extracted_at").alias("first_time"),
        F.max("extracted_at").alias("last_time"),
        F.max_by("price_usd", "extracted_at").alias("last_price"),
    ]


def coin_totals(silver: DataFrame) -> DataFrame:
    """Per coin over all history: price sum, minimum, maximum and row count,
    first and newest time, and newest price.  Totals of disjoint sets of rows
    can be added up."""
    return silver.groupBy("coin").agg(*_totals())


def day_totals(silver: DataFrame) -> DataFrame:
    """The totals per UTC day and coin, and the day's volatility: all that the
    daily summary and the totals per coin need from silver."""
    day = utc_date("extracted_at").alias("summary_date")
    return silver.groupBy(day, "coin").agg(*_totals(), sample_stddev("price_usd").alias("volatility"))


def summary_of(days: DataFrame) -> DataFrame:
    """The daily summary from ``day_totals``."""
    return _finish_summary(days.withColumnRenamed("price_sum", "_sum"), ["summary_date", "coin"])


def sum_totals(parts: DataFrame) -> DataFrame:
    """Totals per coin from totals of disjoint sets of its rows."""
    return parts.groupBy("coin").agg(
        F.sum("price_sum").cast("decimal(38,8)").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("records_count").alias("records_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max_by("last_price", "last_time").alias("last_price"),
    )


def metrics_of(totals: DataFrame) -> DataFrame:
    return totals.select(
        "coin",
        exact_mean("price_sum", "records_count").alias("avg_price"),
        "min_price",
        "max_price",
        "records_count",
    )


def latest_of(totals: DataFrame) -> DataFrame:
    return totals.select("coin", F.col("last_price").alias("price_usd"), F.col("last_time").alias("extracted_at"))


def coin_metrics(silver: DataFrame) -> DataFrame:
    """Per coin over all history: exact mean, min, max and row count."""
    return metrics_of(coin_totals(silver))


# Frame statistics run on a double copy of the price: a mean of at most 30
# positive values is then accurate to about 1e-15 relative.
ROLLING_FRAMES = {7: ("ma_7", "volatility_7"), 30: ("ma_30", "volatility_30")}


def with_rolling_columns(rows: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add the five rolling columns to rows holding ``coin, price_usd, extracted_at``."""
    rolled = trailing_row_stats(rows, "price_usd", "daily_return", ROLLING_FRAMES, rows_per_split=rows_per_split)
    return rolled.select(*rows.columns, "daily_return", "ma_7", "ma_30", "volatility_7", "volatility_30")


def rolling_analytics(silver: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Per silver row: return from the previous row, 7- and 30-row moving
    averages and rolling sample standard deviations (0 for one row)."""
    return with_rolling_columns(silver.select("coin", "price_usd", "extracted_at"), rows_per_split)


def latest_prices(silver: DataFrame, run_ts) -> DataFrame:
    """Rows for the latest-price mart: newest price per coin, stamped ``run_ts``."""
    return latest_rows(silver).withColumn("updated_at", ts_lit(run_ts))


def price_change_rows(silver: DataFrame, run_ts) -> DataFrame:
    return price_changes(silver).withColumn("updated_at", ts_lit(run_ts))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Last write wins: every update replaces its key; other target rows stay."""
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.select(*updates.columns).unionByName(updates)


def price_ranking(silver: DataFrame) -> DataFrame:
    """All coins' latest prices, highest first, ties by coin."""
    return rank_prices(latest_rows(silver))


def rank_prices(latest: DataFrame) -> DataFrame:
    """Rows of one price per coin, such as the latest-price mart, highest first."""
    ranked = with_positions(latest.select("coin", "price_usd", "extracted_at"), [F.col("price_usd").desc(), F.col("coin")])
    return ranked.select("position", "coin", "price_usd", "extracted_at")


def recent_daily_history(silver: DataFrame, coin: str = "vorantium", n: int = 30) -> DataFrame:
    """One coin's ``n`` newest daily summary rows, newest first."""
    return newest_days(daily_summary(silver.filter(F.col("coin") == F.lit(coin))), coin, n)


def newest_days(summary: DataFrame, coin: str = "vorantium", n: int = 30) -> DataFrame:
    """The ``n`` newest rows that a daily summary table holds for one coin."""
    days = summary.filter(F.col("coin") == F.lit(coin))
    return days.orderBy(F.col("summary_date").desc()).limit(n).select(
        "summary_date", "coin", "min_price", "max_price", "avg_price", "volatility"
    )


def largest_changes(changes: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """The ``k`` rows of a price-change table with the largest (or, ascending,
    smallest) 24-hour percent change; NULLs last, ties by coin."""
    order = F.col("change_24h_pct").asc_nulls_last() if ascending else F.col("change_24h_pct").desc_nulls_last()
    top = changes.orderBy(order, F.col("coin")).limit(k)
    w = Window.orderBy(order, F.col("coin"))
    return top.select(
        F.row_number().over(w).cast("long").alias("position"),
        "coin",
        "current_price",
        "change_24h_pct",
        "change_7d_pct",
        "change_30d_pct",
    )


def top_movers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins with the largest 24-hour percent change; NULLs last."""
    return largest_changes(price_changes(silver), k)


def bottom_movers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins with the most negative 24-hour percent change; NULLs last."""
    return largest_changes(price_changes(silver), k, ascending=True)


def volatility_ranking(silver: DataFrame, k: int = 10) -> DataFrame:
    """Coins ranked by 30-row volatility relative to the 30-row moving average,
    both taken at each coin's newest row.

    Only the newest 30 rows of a coin matter; the per-coin limit is applied
    inside each map task before the shuffle, so a long series costs no more
    than a short one downstream.
    """
    newest = Window.partitionBy("coin").orderBy(F.col("extracted_at").desc())
    last30 = silver.select("coin", "price_usd", "extracted_at").withColumn(
        "_rk", F.row_number().over(newest)
    ).filter(F.col("_rk") <= 30)
    stats = last30.groupBy("coin").agg(
        F.max("extracted_at").alias("extracted_at"),
        (F.sum("price_usd").cast("double") / F.count("price_usd")).alias("ma_30"),
        sample_stddev("price_usd").alias("volatility_30"),
    )
    ranked = stats.withColumn("relative_volatility", F.col("volatility_30") / F.col("ma_30"))
    order = [F.col("relative_volatility").desc_nulls_last(), F.col("coin")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "coin",
        "extracted_at",
        "ma_30",
        "volatility_30",
        "relative_volatility",
    )
