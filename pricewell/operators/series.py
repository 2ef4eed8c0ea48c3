"""Per-series point-in-time operators: latest row, as-of lookbacks, changes.

Everything is an aggregate keyed by coin, so partial aggregation collapses
each series inside every map task before the shuffle, however long the
series is.  Lookbacks anchor on each coin's own newest row and have no lower
bound, so silver is never pruned by age.

A full build takes lookbacks in two steps.  The newest row of each coin and
week is found first; then only the weeks that hold a cutoff are read by row.
Both joins and aggregates go by coin and week, so no task gets all rows of a
densely polled coin, however many coins there are.

An incremental run already knows each coin's first and newest row, and
searches back from there in ever longer steps until every coin has its match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.numeric import percent_change
from pricewell.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, floor_micros, hours_to_micros, to_micros, ts_lit
from pricewell.sources.tables import materialize

DEFAULT_CHANGE_HOURS = (24, 168, 720)
CHANGE_LABELS = {24: "24h", 168: "7d", 720: "30d"}
_WEEK = 7 * MICROS_PER_DAY


def latest_rows(silver: DataFrame, key: str = "coin", ts: str = "extracted_at",
                value: str = "price_usd") -> DataFrame:
    """Newest row per key: ``key, value, ts``."""
    return silver.groupBy(key).agg(
        F.max_by(value, ts).alias(value),
        F.max(ts).alias(ts),
    ).select(key, value, ts)


def as_of(silver: DataFrame, at, key: str = "coin", ts: str = "extracted_at",
          value: str = "price_usd") -> DataFrame:
    """Newest row per key with ``ts <= at``; keys whose rows all come later are absent."""
    return latest_rows(silver.filter(F.col(ts) <= ts_lit(at)), key, ts, value)


def _eligible(hours: Sequence[float], ts: str, value: str) -> list[Column]:
    """``_t{i}, _p{i}``: newest time and its value at or before each cutoff."""
    found = []
    for i, h in enumerate(hours):
        at = F.when(F.unix_micros(ts) <= F.unix_micros("_anchor") - F.lit(hours_to_micros(h)), F.col(ts))
        found += [F.max(at).alias(f"_t{i}"), F.max_by(value, at).alias(f"_p{i}")]
    return found


def _lookback_aggregate(silver: DataFrame, hours: Sequence[float], key: str, ts: str,
                        value: str) -> DataFrame:
    """Per key: anchor time and value, plus ``_t{i}``/``_p{i}`` for each lookback."""
    rows = silver.select(key, ts, value, floor_micros(F.unix_micros(ts), _WEEK).alias("_week"))
    weeks = materialize(rows.groupBy(key, "_week").agg(F.max_by(value, ts).alias(value), F.max(ts).alias(ts)), "weeks")
    anchors = materialize(weeks.groupBy(key).agg(F.max(ts).alias("_anchor")), "anchors")
    cutoffs = [floor_micros(F.unix_micros("_anchor") - F.lit(hours_to_micros(h)), _WEEK) for h in hours]
    searched = anchors.select(key, "_anchor", F.explode(F.array_distinct(F.array(*cutoffs))).alias("_week"))
    near = rows.join(searched, [key, "_week"]).unionByName(weeks.join(anchors, key))
    by_week = near.groupBy(key, "_week").agg(
        F.max("_anchor").alias("_anchor"), F.max(ts).alias("_last"), F.max_by(value, ts).alias("_now"), *_eligible(hours, ts, value))
    best = [f(c).alias(c) for i in range(len(hours))
            for c, f in ((f"_t{i}", F.max), (f"_p{i}", lambda c, i=i: F.max_by(c, f"_t{i}")))]
    return by_week.groupBy(key).agg(F.max("_anchor").alias("snapshot_time"), F.max_by("_now", "_last").alias("current_price"), *best)


def search_lookbacks(anchors: DataFrame, rows_between: Callable[[int, int], DataFrame],
                     hours: Sequence[float] = DEFAULT_CHANGE_HOURS, key: str = "coin", ts: str = "extracted_at",
                     value: str = "price_usd") -> DataFrame:
    """The lookbacks of the series in ``anchors`` without reading all of silver.

    ``anchors`` has one row per series: ``key, current_price, snapshot_time,
    first_time`` (its newest and oldest row).  ``rows_between(start, end)``
    reads silver's rows from ``start`` up to but not including ``end``, in
    microseconds.  The search goes back from the newest anchor, twice as far
    each time, and ends when no series with rows before its cutoff lacks a
    match.
    """
    names = [c for i in range(len(hours)) for c in (f"_t{i}", f"_p{i}")]
    kinds = [anchors.schema[c].dataType for c in ("snapshot_time", "current_price")] * len(hours)
    state = anchors.select(key, "current_price", "snapshot_time", "first_time",
                           *(F.lit(None).cast(t).alias(c) for c, t in zip(names, kinds)))
    open_ = F.lit(False)
    for i, h in enumerate(hours):
        cutoff = F.unix_micros("snapshot_time") - F.lit(hours_to_micros(h))
        open_ = open_ | (F.col(f"_t{i}").isNull() & (F.unix_micros("first_time") <= cutoff))
    oldest, newest = anchors.agg(F.unix_micros(F.min("first_time")), F.unix_micros(F.max("snapshot_time"))).first()
    end, span, done = (newest or 0) + 1, hours_to_micros(max(hours)) + _WEEK, []
    while oldest is not None and end > oldest:
        wanted = state.select(key, F.col("snapshot_time").alias("_anchor"))
        found = rows_between(end - span, end).select(key, ts, value).join(wanted, key).groupBy(key).agg(*_eligible(hours, ts, value))
        later = found.select(key, *(F.col(c).alias(f"{c}_new") for c in names))
        state = materialize(
            state.join(later, key, "left").select(
                key, "current_price", "snapshot_time", "first_time",
                *(F.when(F.col(f"_t{c[2:]}").isNull(), F.col(f"{c}_new")).otherwise(F.col(c)).alias(c) for c in names))
            .withColumn("_open", open_), "lookbacks")
        done.append(state.where(~F.col("_open")).drop("_open"))
        state = state.where("_open").drop("_open")
        if state.isEmpty():
            break
        end, span = end - span, 2 * span
    for part in done:
        state = state.unionByName(part)
    return state.drop("first_time")


def lookback_prices(silver: DataFrame, hours: Sequence[float] = (1, 24, 168, 720, 8760),
                    key: str = "coin", ts: str = "extracted_at", value: str = "price_usd") -> DataFrame:
    """One row per coin and lookback: the as-of price at ``snapshot_time - h``."""
    agg = _lookback_aggregate(silver, hours, key, ts, value)
    items = F.array(*[
        F.struct(
            F.lit(h).cast("long").alias("lookback_hours"),
            F.col(f"_t{i}").alias("past_time"),
            F.col(f"_p{i}").alias("past_price"),
        )
        for i, h in enumerate(hours)
    ])
    return agg.select(key, "snapshot_time", "current_price", F.inline(items)).select(
        key,
        "lookback_hours",
        "snapshot_time",
        "current_price",
        "past_time",
        "past_price",
        percent_change("current_price", "past_price").alias("change_pct"),
    )


def price_changes(silver: DataFrame, key: str = "coin", ts: str = "extracted_at",
                  value: str = "price_usd") -> DataFrame:
    """The change table: latest price and its 24-hour, 7-day and 30-day as-of
    prices and percent changes (NULL when history is too short)."""
    return change_columns(_lookback_aggregate(silver, DEFAULT_CHANGE_HOURS, key, ts, value), key)


def change_columns(found: DataFrame, key: str = "coin") -> DataFrame:
    """The change table from each series' default lookbacks."""
    cols = [key, "current_price", "snapshot_time"]
    prices = [F.col(f"_p{i}").alias(f"price_{CHANGE_LABELS[h]}_ago") for i, h in enumerate(DEFAULT_CHANGE_HOURS)]
    pcts = [
        percent_change("current_price", f"_p{i}").alias(f"change_{CHANGE_LABELS[h]}_pct")
        for i, h in enumerate(DEFAULT_CHANGE_HOURS)
    ]
    return found.select(*cols, *prices, *pcts)


def changes_at_time(silver: DataFrame, at, ts: str = "extracted_at") -> DataFrame:
    """The change table as it would have been computed at ``at``."""
    return price_changes(silver.filter(F.col(ts) <= ts_lit(at)))


def price_at_time(silver: DataFrame, at) -> DataFrame:
    """Every coin's last known price at ``at`` and its age in whole seconds."""
    rows = as_of(silver, at)
    age = (F.lit(to_micros(at)) - F.unix_micros("extracted_at"))
    seconds = (age - F.pmod(age, F.lit(1_000_000))) / F.lit(1_000_000)
    return rows.select("coin", "price_usd", "extracted_at", seconds.cast("long").alias("age_seconds"))


def stale_series(silver: DataFrame, as_of_ts="2024-12-21T00:00:00", max_age_hours: float = 24) -> DataFrame:
    """Coins whose newest row is older than ``max_age_hours`` at ``as_of_ts``."""
    latest = latest_rows(silver)
    bound = to_micros(as_of_ts) - hours_to_micros(max_age_hours)
    age = (F.lit(to_micros(as_of_ts)) - F.unix_micros("extracted_at")).cast("double") / F.lit(float(MICROS_PER_HOUR))
    return latest.filter(F.unix_micros("extracted_at") < F.lit(bound)).select(
        "coin",
        F.col("extracted_at").alias("last_extracted_at"),
        F.col("price_usd").alias("last_price"),
        age.alias("age_hours"),
    )
