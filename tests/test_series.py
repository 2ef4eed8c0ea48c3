"""Derived tables over a small silver series with known answers.

The series exercises the boundaries: a row exactly on a lookback cutoff, one
a microsecond past it, a 40-day gap, a single tiny price, a flat series and
a 32-row ramp that fills and slides both rolling frames.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import by_key, silver, ts
from pricewell.operators import marts, reports, series


def _rows():
    rows = [
        ("alpha", "2024-01-01 00:00:00", 100),
        ("alpha", "2024-01-23 12:00:00", 110),
        ("alpha", "2024-01-24 06:00:00", 120),
        ("alpha", "2024-01-30 00:00:00", 125),
        ("alpha", "2024-01-30 12:00:00", 130),
        ("alpha", "2024-01-31 00:00:00", 150),
        ("beta", "2024-01-31 00:00:00", "0.00001234"),
        ("gamma", "2023-12-01 00:00:00", 8),
        ("gamma", "2024-01-10 00:00:00", 6),
        ("delta", "2024-01-30 00:00:00.000001", 2),
        ("delta", "2024-01-30 23:59:59", 2),
        ("delta", "2024-01-31 00:00:00", 2),
    ]
    start = dt.datetime(2024, 1, 1)
    for i in range(32):
        rows.append(("ramp", (start + dt.timedelta(hours=12 * i)).isoformat(sep=" "), i + 1))
    return rows


@pytest.fixture(scope="module")
def quotes(spark):
    return silver(spark, _rows())


def close(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


def test_price_changes(quotes):
    got = by_key(series.price_changes(quotes), "coin")
    expected = {
        "alpha": (150, "2024-01-31 00:00:00", 125, 110, 100, 20, 36.363636, 50),
        "ramp": (32, "2024-01-16 12:00:00", 30, 18, None, 6.666667, 77.777778, None),
        "gamma": (6, "2024-01-10 00:00:00", 8, 8, 8, -25, -25, -25),
        "beta": (Decimal("0.00001234"), "2024-01-31 00:00:00", None, None, None, None, None, None),
        "delta": (2, "2024-01-31 00:00:00", None, None, None, None, None, None),
    }
    assert set(got) == set(expected)
    for coin, (cur, at, p24, p7, p30, c24, c7, c30) in expected.items():
        row = got[coin]
        assert row["current_price"] == Decimal(cur) and row["snapshot_time"] == ts(at)
        for key, want in (("price_24h_ago", p24), ("price_7d_ago", p7), ("price_30d_ago", p30)):
            assert row[key] == (None if want is None else Decimal(want)), (coin, key)
        for key, want in (("change_24h_pct", c24), ("change_7d_pct", c7), ("change_30d_pct", c30)):
            assert close(row[key], want), (coin, key, row[key])


def test_movers_and_ranking_order(quotes):
    assert [r["coin"] for r in marts.top_movers(quotes, 10).orderBy("position").collect()] == [
        "alpha", "ramp", "gamma", "beta", "delta"]
    assert [r["coin"] for r in marts.price_ranking(quotes).orderBy("position").collect()] == [
        "alpha", "ramp", "gamma", "delta", "beta"]
    assert [r["position"] for r in marts.price_ranking(quotes).orderBy("position").collect()] == [1, 2, 3, 4, 5]


def test_bucket_summary_deals_rows_to_tasks_before_it_groups_them(spark):
    rows = spark.range(0, 6000, 1, 1).selectExpr(
        "concat('c', id % 3) coin", "timestamp_seconds(id * 1200) extracted_at", "cast(id as decimal(20,8)) price_usd")
    dealt, whole = marts.bucket_summary(rows, 1, rows_per_task=500), marts.bucket_summary(rows, 1)
    assert sorted(dealt.collect()) == sorted(whole.collect())
    groups = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(groups) == 12 and sum(groups) == 6000 and max(groups) < 1000
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("partial_min")


def test_daily_summary(quotes):
    days = by_key(marts.daily_summary(quotes), "summary_date", "coin")
    assert len(days) == 26
    d = dt.date
    assert days[(d(2024, 1, 30), "alpha")]["avg_price"] == Decimal("127.5")
    assert close(days[(d(2024, 1, 30), "alpha")]["volatility"], 3.535534)
    assert days[(d(2024, 1, 30), "alpha")]["records_count"] == 2
    assert days[(d(2024, 1, 31), "alpha")]["volatility"] == 0.0
    assert days[(d(2024, 1, 30), "delta")]["records_count"] == 2
    assert close(days[(d(2024, 1, 1), "ramp")]["volatility"], 0.707107)


def test_metrics(quotes):
    m = by_key(marts.coin_metrics(quotes), "coin")
    assert (m["alpha"]["avg_price"], m["alpha"]["min_price"], m["alpha"]["max_price"], m["alpha"]["records_count"]) == (
        Decimal("122.5"), Decimal(100), Decimal(150), 6)
    assert m["ramp"]["avg_price"] == Decimal("16.5") and m["gamma"]["avg_price"] == Decimal(7)
    assert m["beta"]["avg_price"] == Decimal("0.00001234")


def test_exact_mean_rounds_half_away_from_zero(spark):
    # 0.00000001 + 0.00000002 over 2 rows = 0.000000015 -> 0.00000002
    q = silver(spark, [("x", "2024-01-01 00:00:00", "0.00000001"), ("x", "2024-01-01 01:00:00", "0.00000002")])
    assert marts.coin_metrics(q).first()["avg_price"] == Decimal("0.00000002")


def test_rolling(quotes):
    rows = marts.rolling_analytics(quotes).collect()
    assert len(rows) == 44
    ramp = sorted((r for r in rows if r["coin"] == "ramp"), key=lambda r: r["extracted_at"])
    expected = {
        1: (None, 1, 1, 0, 0),
        2: (1, 1.5, 1.5, 0.707107, 0.707107),
        7: (0.166667, 4, 4, 2.160247, 2.160247),
        8: (0.142857, 5, 4.5, 2.160247, 2.449490),
        30: (0.034483, 27, 15.5, 2.160247, 8.803408),
        31: (0.033333, 28, 16.5, 2.160247, 8.803408),
    }
    for n, want in expected.items():
        r = ramp[n - 1]
        got = (r["daily_return"], r["ma_7"], r["ma_30"], r["volatility_7"], r["volatility_30"])
        assert all(close(a, b) for a, b in zip(got, want)), (n, got)


def test_late_row_moves_lookback_and_day(spark, quotes):
    late = quotes.unionByName(silver(spark, [("alpha", "2024-01-24 00:00:00", 115)]))
    alpha = by_key(series.price_changes(late), "coin")["alpha"]
    assert alpha["current_price"] == Decimal(150)
    assert alpha["price_7d_ago"] == Decimal(115)
    assert close(alpha["change_7d_pct"], 30.434783)
    day = by_key(marts.daily_summary(late), "summary_date", "coin")[(dt.date(2024, 1, 24), "alpha")]
    assert day["avg_price"] == Decimal("117.5") and day["records_count"] == 2


def test_time_frames(quotes):
    rows = by_key(reports.moving_average_days(quotes), "coin", "extracted_at")
    alpha = rows[("alpha", ts("2024-01-31 00:00:00"))]
    # 7 days back (exclusive) holds 120, 125, 130, 150
    assert close(alpha["ma_7d"], 131.25)
    # 30 days back: 2024-01-01 is exactly 30 days earlier, so outside
    assert close(alpha["ma_30d"], (110 + 120 + 125 + 130 + 150) / 5)
    assert rows[("beta", ts("2024-01-31 00:00:00"))]["volatility_7d"] == 0.0


def test_lookbacks_search_only_as_far_back_as_needed(spark):
    rows = [("a", "2024-06-30 00:00:00", 9), ("a", "2024-06-28 12:00:00", 8), ("a", "2024-05-01 00:00:00", 7),
            ("b", "2024-06-30 00:00:00", 5), ("b", "2024-06-29 00:00:00", 4)]
    old = [("c", "2023-11-20 00:00:00", 3), ("c", "2020-01-05 00:00:00", 2), ("c", "2020-01-01 00:00:00", 1)]
    for held, steps in ((rows[:2] + rows[3:], 1), (rows, 2), (rows + old, 7)):
        table, read = silver(spark, held), []

        def between(start, end):
            read.append((start, end))
            at = F.unix_micros("extracted_at")
            return table.where((at >= start) & (at < end))

        totals = marts.coin_totals(table)
        anchors = totals.select("coin", F.col("last_price").alias("current_price"), F.col("last_time").alias("snapshot_time"), "first_time")
        found = series.change_columns(series.search_lookbacks(anchors, between))
        assert sorted(found.collect()) == sorted(series.price_changes(table).collect())
        assert len(read) <= steps and all(later[0] == earlier[1] for later, earlier in zip(read, read[1:]))
    assert series.search_lookbacks(anchors.limit(0), between).count() == 0


def test_benchmark_beta_of_a_coin_that_never_moves(spark):
    days = [f"2024-01-0{d} 12:00:00" for d in range(1, 6)]
    moving = [("lead", at, price) for at, price in zip(days, (100, 110, 99, 120, 90))]
    double = [("twice", at, price) for at, price in zip(days, (200, 220, 198, 240, 180))]
    pegged = [("peg", at, 1) for at in days]
    found = by_key(reports.benchmark_beta(silver(spark, moving + double + pegged), "lead"), "coin")
    assert (found["peg"]["n_days"], found["peg"]["beta"], found["peg"]["correlation"]) == (4, 0.0, None)
    assert found["twice"]["beta"] == pytest.approx(1) and found["twice"]["correlation"] == pytest.approx(1)
