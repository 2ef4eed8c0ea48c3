"""Monitoring and analysis reports over silver, marts and the watchlist."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricewell.functions.numeric import exact_mean, percent_change, simple_return
from pricewell.functions.timecols import (
    MICROS_PER_HOUR,
    floor_micros,
    hours_between,
    hours_to_micros,
    to_micros,
    utc_date,
)
from pricewell.operators.series import latest_rows, price_changes
from pricewell.operators.snapshots import listed_coins
from pricewell.operators.windows import DEFAULT_ROWS_PER_SPLIT, trailing_time_stats, with_trailing_rows
from pricewell.sources.tables import materialize

PREV_PRICE = {"_prev_price": lambda w: F.lag("price_usd").over(w), "_prev_at": lambda w: F.lag("extracted_at").over(w)}


def with_previous(silver: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Silver rows with the previous row's price and time in the same coin."""
    base = silver.select("coin", "price_usd", "extracted_at")
    return with_trailing_rows(base, PREV_PRICE, 2, rows_per_split=rows_per_split)


def coin_coverage(silver: DataFrame) -> DataFrame:
    """Per coin: first and last observation, rows and distinct UTC days with data."""
    return silver.groupBy("coin").agg(
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count(F.lit(1)).alias("records_count"),
        F.count_distinct(utc_date("extracted_at")).alias("active_days"),
    )


def drawdown_from_peak(silver: DataFrame) -> DataFrame:
    """Per coin: all-time high (first time reached), latest price and drawdown."""
    earliest_peak = F.struct(F.col("price_usd"), -F.unix_micros("extracted_at"))
    agg = silver.groupBy("coin").agg(
        F.max("price_usd").alias("peak_price"),
        F.max_by("extracted_at", earliest_peak).alias("peak_at"),
        F.max_by("price_usd", "extracted_at").alias("latest_price"),
        F.max("extracted_at").alias("latest_at"),
    )
    return agg.select(
        "coin", "peak_price", "peak_at", "latest_price", "latest_at",
        percent_change("latest_price", "peak_price").alias("drawdown_pct"),
    )


def late_arrivals(silver: DataFrame, max_delay_hours: float = 1) -> DataFrame:
    """Per event day: rows loaded more than ``max_delay_hours`` after their stamp."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("extracted_at")
    late = silver.filter(delay_us > F.lit(hours_to_micros(max_delay_hours)))
    return late.groupBy(utc_date("extracted_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("coin").alias("coins"),
        (F.max(delay_us).cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def fetch_gaps(silver: DataFrame, min_gap_hours: float = 24,
               rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Consecutive rows of a coin at least ``min_gap_hours`` apart."""
    rows = with_previous(silver, rows_per_split)
    gap_us = F.unix_micros("extracted_at") - F.unix_micros("_prev_at")
    return rows.filter(gap_us >= F.lit(hours_to_micros(min_gap_hours))).select(
        "coin",
        F.col("_prev_at").alias("gap_start"),
        F.col("extracted_at").alias("gap_end"),
        hours_between("extracted_at", "_prev_at").alias("gap_hours"),
    )


def price_spikes(silver: DataFrame, threshold: float = 0.5,
                 rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Rows whose price moved by at least ``threshold`` from the previous row."""
    rows = with_previous(silver, rows_per_split).withColumn(
        "ret", simple_return("price_usd", "_prev_price")
    )
    return rows.filter(F.abs("ret") >= F.lit(float(threshold))).select(
        "coin",
        "extracted_at",
        "price_usd",
        F.col("_prev_at").alias("prev_extracted_at"),
        F.col("_prev_price").alias("prev_price"),
        "ret",
    )


def _daily_rows(silver: DataFrame) -> DataFrame:
    """One row per coin and UTC day: close (newest) price and exact mean."""
    return silver.groupBy("coin", utc_date("extracted_at").alias("summary_date")).agg(
        F.max_by("price_usd", "extracted_at").alias("close_price"),
        F.sum("price_usd").alias("_sum"),
        F.count("price_usd").alias("_n"),
    )


# Per-coin windows below run over one row per coin and day, which the time
# span bounds (a few thousand rows even for the busiest coin).
def _by_day():
    return Window.partitionBy("coin").orderBy("summary_date")


def daily_close_change(silver: DataFrame) -> DataFrame:
    """Per coin and day: last price of the day and change from the previous day with data."""
    days = _daily_rows(silver)
    prev = F.lag("close_price").over(_by_day())
    return days.select("coin", "summary_date", "close_price", prev.alias("prev_close")).select(
        "coin", "summary_date", "close_price", "prev_close",
        percent_change("close_price", "prev_close").alias("change_pct"),
    )


def market_daily_breadth(silver: DataFrame) -> DataFrame:
    """Per day: coins whose daily mean rose, fell or stayed flat against their previous day."""
    days = _daily_rows(silver).select("coin", "summary_date", exact_mean("_sum", "_n").alias("avg"))
    prev = F.lag("avg").over(_by_day())
    cmp = days.select("summary_date", "avg", prev.alias("prev"))
    return cmp.groupBy("summary_date").agg(
        F.count_if(F.col("avg") > F.col("prev")).alias("advancers"),
        F.count_if(F.col("avg") < F.col("prev")).alias("decliners"),
        F.count_if(F.col("avg") == F.col("prev")).alias("unchanged"),
    )


def moving_average_days(silver: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Per row: mean and sample standard deviation over the trailing 7 and 30 days of time."""
    spans = {"d7": hours_to_micros(168), "d30": hours_to_micros(720)}
    stats = trailing_time_stats(silver, "price_usd", spans, rows_per_split=rows_per_split)
    return stats.select(
        "coin",
        "extracted_at",
        "price_usd",
        F.col("d7_mean").alias("ma_7d"),
        F.col("d30_mean").alias("ma_30d"),
        F.col("d7_std").alias("volatility_7d"),
        F.col("d30_std").alias("volatility_30d"),
    )


def asof_price_grid(silver: DataFrame, step_hours: float = 12, origin="2023-01-01T00:00:00",
                    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Every coin resampled onto ``origin + i * step``, carrying the last price forward.

    A row covers the grid points from its own time up to just before the
    coin's next row; the newest row covers up to the newest time in silver.
    Each row emits only the points it covers, so the work is proportional
    to the output, with no join between rows and grid points.
    """
    step, origin_us = hours_to_micros(step_hours), to_micros(origin)
    end_us = silver.select(F.max(F.unix_micros("extracted_at"))).scalar()

    def first_point_at_or_after(us):
        return F.greatest(
            F.lit(origin_us),
            floor_micros(us - F.lit(1), step, origin_us) + F.lit(step),
        )

    def points(price, at, lo_us, hi_us_exclusive):
        first = first_point_at_or_after(lo_us)
        last = floor_micros(hi_us_exclusive - F.lit(1), step, origin_us)
        grid = F.when(last >= first, F.sequence(first, last, F.lit(step)))
        return F.explode(grid).alias("_g"), price.alias("price_usd"), at.alias("source_time")

    # Each row with a predecessor emits the predecessor's points [prev, this).
    rows = with_previous(silver, rows_per_split).filter(F.col("_prev_at").isNotNull())
    earlier = rows.select(
        "coin",
        *points(F.col("_prev_price"), F.col("_prev_at"), F.unix_micros("_prev_at"), F.unix_micros("extracted_at")),
    )
    newest = latest_rows(silver).select(
        "coin",
        *points(F.col("price_usd"), F.col("extracted_at"), F.unix_micros("extracted_at"), end_us + F.lit(1)),
    )
    return earlier.unionByName(newest).select(
        "coin", F.timestamp_micros("_g").alias("grid_time"), "price_usd", "source_time"
    )


def watchlist_coverage(watchlist: DataFrame, silver: DataFrame, currency: str = "usd") -> DataFrame:
    """Listed coins without data and coins with data that nobody listed."""
    listed = listed_coins(watchlist, currency).select("coin", F.lit(True).alias("_listed"))
    seen = silver.groupBy("coin").agg(F.max("extracted_at").alias("last_extracted_at"))
    both = listed.join(seen, "coin", "full_outer")
    return both.select(
        "coin",
        F.coalesce("_listed", F.lit(False)).alias("on_watchlist"),
        F.col("last_extracted_at").isNotNull().alias("in_silver"),
        "last_extracted_at",
    )


def _drift_status(mart_present, silver_present, differs):
    return (
        F.when(~mart_present, F.lit("missing_in_mart"))
        .when(~silver_present, F.lit("missing_in_silver"))
        .when(differs, F.lit("differs"))
    )


def latest_mart_drift(latest_mart: DataFrame, silver: DataFrame) -> DataFrame:
    """Coins where the stored latest-price mart and silver's newest row disagree."""
    mart = latest_mart.select(
        "coin", F.col("price_usd").alias("mart_price"), F.col("extracted_at").alias("mart_extracted_at"),
        F.lit(True).alias("_m"),
    )
    fresh = latest_rows(silver).select(
        "coin", F.col("price_usd").alias("silver_price"), F.col("extracted_at").alias("silver_extracted_at"),
        F.lit(True).alias("_s"),
    )
    both = mart.join(fresh, "coin", "full_outer")
    differs = ~F.col("mart_price").eqNullSafe(F.col("silver_price")) | ~F.col("mart_extracted_at").eqNullSafe(
        F.col("silver_extracted_at")
    )
    status = _drift_status(F.col("_m").isNotNull(), F.col("_s").isNotNull(), differs)
    return both.select(
        "coin", status.alias("status"), "mart_price", "mart_extracted_at", "silver_price", "silver_extracted_at"
    ).filter(F.col("status").isNotNull())


CHANGE_VALUES = ["current_price", "snapshot_time", "price_24h_ago", "price_7d_ago", "price_30d_ago"]


def changes_mart_drift(changes_mart: DataFrame, silver: DataFrame) -> DataFrame:
    """Coins where the stored change mart and changes recomputed from silver disagree."""
    mart = changes_mart.select("coin", *[F.col(c).alias("m_" + c) for c in CHANGE_VALUES], F.lit(True).alias("_m"))
    fresh = price_changes(silver).select(
        "coin", *[F.col(c).alias("s_" + c) for c in CHANGE_VALUES], F.lit(True).alias("_s")
    )
    both = mart.join(fresh, "coin", "full_outer")
    differs = F.lit(False)
    for c in CHANGE_VALUES:
        differs = differs | ~F.col("m_" + c).eqNullSafe(F.col("s_" + c))
    status = _drift_status(F.col("_m").isNotNull(), F.col("_s").isNotNull(), differs)
    return both.select(
        "coin",
        status.alias("status"),
        F.col("m_snapshot_time").alias("mart_snapshot_time"),
        F.col("s_snapshot_time").alias("silver_snapshot_time"),
    ).filter(F.col("status").isNotNull())


@F.pandas_udf(StringType())
def normalized_coin_id(coins: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower-cased."""
    return coins.map(lambda c: None if c is None else unicodedata.normalize("NFC", c).strip().lower())


def coin_id_collisions(silver: DataFrame) -> DataFrame:
    """Distinct coin ids that differ only by case, surrounding white space or
    Unicode form.  Normalisation runs once per distinct coin, not per row."""
    per_coin = silver.groupBy("coin").agg(F.count(F.lit(1)).alias("records_count"))
    named = per_coin.withColumn("normalized_id", normalized_coin_id("coin"))
    sizes = named.groupBy("normalized_id").agg(F.count(F.lit(1)).alias("_variants"))
    return (
        named.join(sizes.filter(F.col("_variants") >= 2), "normalized_id")
        .select("normalized_id", "coin", "records_count")
    )


def approx_distinct_coins_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct coins per UTC day (HyperLogLog++, mergeable per task)."""
    return silver.groupBy(utc_date("extracted_at").alias("summary_date")).agg(
        F.approx_count_distinct("coin", rsd).cast("double").alias("coins_approx")
    )


def approx_return_quantiles(silver: DataFrame, accuracy: int = 10_000,
                            rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each coin's row-to-row returns.

    ``percentile_approx`` keeps a mergeable quantile summary per coin, so a
    long series is summarised inside each task before the shuffle."""
    rets = with_previous(silver, rows_per_split).select(
        "coin", simple_return("price_usd", "_prev_price").alias("ret")
    ).filter(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], accuracy)
    agg = rets.groupBy("coin").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    return agg.select(
        "coin", "n_returns",
        F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"),
    )


def silver_partition_stats(silver: DataFrame, max_delay_hours: float = 1) -> DataFrame:
    """Per UTC month of silver: rows, distinct coins and rows loaded more than
    ``max_delay_hours`` after their stamp.  Counted per coin first, so a month
    is never gathered whole."""
    late = F.unix_micros("loaded_at") - F.unix_micros("extracted_at") > F.lit(hours_to_micros(max_delay_hours))
    month = F.trunc(utc_date("extracted_at"), "month")
    per_coin = silver.groupBy(month.alias("month"), "coin").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late")
    )
    return per_coin.groupBy("month").agg(
        F.sum("records").alias("records_count"), F.count(F.lit(1)).alias("coins"), F.sum("late").alias("late_rows")
    )


def quarantine_summary(rejected: DataFrame, fatal: DataFrame) -> DataFrame:
    """Rejected entries and fatal snapshots per UTC day of arrival and reason,
    from the two quarantine tables."""
    def counted(rows: DataFrame, entries: int) -> DataFrame:
        return rows.select(utc_date("received_at").alias("received_date"), "reason",
                           F.lit(entries).alias("_entry"), F.lit(1 - entries).alias("_fatal"))

    return counted(rejected, 1).unionByName(counted(fatal, 0)).groupBy("received_date", "reason").agg(
        F.sum("_entry").alias("rejected_entries"), F.sum("_fatal").alias("fatal_snapshots")
    )


def cross_rates(silver: DataFrame, base: str = "vorantium") -> DataFrame:
    """Every silver row priced in units of ``base``, at its last known price.

    The base price is looked up once per distinct time, not per row.  Times
    are filled forward within each hour, and an hour starts from the newest
    base row of the hours before it, so neither the base coin nor a busy
    period is gathered in one task; only one row per hour of the calendar is.
    """
    own = F.when(F.col("coin") == F.lit(base), F.struct(F.col("extracted_at").alias("at"), F.col("price_usd").alias("price")))
    times = materialize(
        silver.groupBy("extracted_at").agg(F.max(own).alias("_own"))
        .withColumn("_hour", floor_micros(F.unix_micros("extracted_at"), MICROS_PER_HOUR)),
        "times",
    )
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    started = times.groupBy("_hour").agg(F.max("_own").alias("_newest")).select(
        "_hour", F.max("_newest").over(earlier).alias("_before")
    )
    so_far = Window.partitionBy("_hour").orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    known = times.join(started, "_hour").select(
        "extracted_at", F.coalesce(F.max("_own").over(so_far), F.col("_before")).alias("_base")
    )
    price = F.col("_base.price")
    return silver.select("coin", "extracted_at", "price_usd").join(known, "extracted_at").select(
        "coin", "extracted_at", "price_usd", price.alias("base_price"), F.col("_base.at").alias("base_time"),
        F.when(price > 0, F.col("price_usd").cast("double") / price.cast("double")).alias("price_in_base"),
    )


def benchmark_beta(silver: DataFrame, benchmark: str = "vorantium") -> DataFrame:
    """Per coin: beta and correlation of its daily returns against ``benchmark``.

    A return needs closes on two neighbouring UTC dates.  Only dates on which
    both coins have one count (``n_days``).  Both figures are NULL for fewer
    than two such dates or where the benchmark's returns are all equal, the
    correlation also where the coin's are.
    """
    closes = silver.groupBy("coin", utc_date("extracted_at").alias("_date")).agg(
        F.max_by("price_usd", "extracted_at").alias("_close")
    )
    days = Window.partitionBy("coin").orderBy("_date")
    follows = (F.date_diff("_date", F.lag("_date").over(days)) == 1) & (F.lag("_close").over(days) > 0)
    returns = materialize(
        closes.select("coin", "_date", F.when(follows, simple_return("_close", F.lag("_close").over(days))).alias("_own")),
        "returns",
    )
    # At most one row per date of the calendar.
    leader = returns.filter((F.col("coin") == F.lit(benchmark)) & F.col("_own").isNotNull()).select(
        "_date", F.col("_own").alias("_lead")
    )
    both = returns.join(F.broadcast(leader), "_date", "left")
    own, lead = (F.when(F.col("_own").isNotNull() & F.col("_lead").isNotNull(), F.col(c)) for c in ("_own", "_lead"))
    leader_moves = F.min(lead) < F.max(lead)
    # Spark's corr fails for a series that never varies, even inside when().
    correlation = F.covar_samp(own, lead) / (F.stddev_samp(own) * F.stddev_samp(lead))
    return both.groupBy("coin").agg(
        F.count(lead).alias("n_days"),
        F.when(leader_moves, F.covar_samp(own, lead) / F.var_samp(lead)).alias("beta"),
        F.when(leader_moves & (F.min(own) < F.max(own)), correlation).alias("correlation"),
    )
