"""Queries whose result SQL does not state exactly, checked against exact
brute-force answers (within their stated tolerance) or against the batch
form they must equal."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows
from pricewell import catalog
from pricewell.functions.timecols import utc_date
from pricewell.operators import marts, series


def test_approx_distinct_coins_within_five_percent(spark):
    folder = data_dir("sf0.01")
    quotes = catalog._t(spark, folder, "quotes")
    exact = {r["d"]: r["n"] for r in quotes.groupBy(utc_date("extracted_at").alias("d"))
             .agg(F.count_distinct("coin").alias("n")).collect()}
    approx = {r["summary_date"]: r["coins_approx"] for r in catalog.approx_distinct_coins_daily(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_approx_return_quantiles_rank_bounds(spark):
    folder = data_dir("odd")
    quotes = catalog._t(spark, folder, "quotes")
    w = Window.partitionBy("coin").orderBy("extracted_at")
    prev = F.lag("price_usd").over(w)
    rets = quotes.select("coin", ((F.col("price_usd") - prev).cast("double") / prev.cast("double")).alias("r"))
    by_coin = {}
    for r in rets.filter(F.col("r").isNotNull()).collect():
        by_coin.setdefault(r["coin"], []).append(r["r"])
    got = {r["coin"]: r for r in catalog.approx_return_quantiles(spark, folder).collect()}
    assert got.keys() == by_coin.keys()
    for coin, values in by_coin.items():
        values.sort()
        n = len(values)
        assert got[coin]["n_returns"] == n
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[coin][col]]
            assert ranks, (coin, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (coin, col)


def _replayed_silver(spark, folder):
    return catalog.bronze_replay(spark, folder)


def test_stream_latest_prices_equals_latest_of_replayed_silver(spark):
    folder = data_dir("odd")
    # rows stamped from processing time differ between runs and are left out
    replay = _replayed_silver(spark, folder).filter(F.col("extracted_at") < F.lit("2025-01-01"))
    expected = {r["coin"]: (r["price_usd"], r["extracted_at"]) for r in rows(series.latest_rows(replay))}
    streamed = {r["coin"]: (r["price_usd"], r["extracted_at"]) for r in rows(catalog.stream_latest_prices(spark, folder))}
    open_coins = {c for c, (_, at) in streamed.items() if at.year >= 2025}
    assert {c: v for c, v in streamed.items() if c not in open_coins} == {
        c: v for c, v in expected.items() if c not in open_coins}


def test_stream_daily_summary_equals_batch(spark):
    folder = data_dir("odd")
    replay = _replayed_silver(spark, folder).filter(F.col("extracted_at") < F.lit("2025-01-01"))
    expected = {(r["summary_date"], r["coin"]): r for r in rows(marts.daily_summary(replay))}
    streamed = {(r["summary_date"], r["coin"]): r for r in rows(catalog.stream_daily_summary(spark, folder))
                if r["summary_date"].year < 2025}
    assert streamed.keys() == expected.keys()
    for k, r in expected.items():
        s = streamed[k]
        assert (s["min_price"], s["max_price"], s["avg_price"], s["records_count"]) == (
            r["min_price"], r["max_price"], r["avg_price"], r["records_count"])
        assert abs(s["volatility"] - r["volatility"]) <= 1e-9 * max(1.0, r["volatility"])


def test_stream_bronze_keeps_every_row(spark):
    folder = data_dir("odd")
    landed = catalog._t(spark, folder, "snapshots")
    archived = catalog.stream_bronze_append(spark, folder)
    cols = ["snapshot_id", "feed", "extracted_at", "received_at", "raw_json"]
    assert sorted(archived.select(*cols).collect()) == sorted(landed.select(*cols).collect())


def test_incremental_refresh_equals_silver_load(spark):
    folder = data_dir("odd")
    fixed = catalog.silver_load(spark, folder).filter(F.col("extracted_at") < F.lit("2025-01-01"))
    streamed = catalog.incremental_refresh(spark, folder)
    known = streamed.filter(F.col("loaded_at") < F.lit("2025-01-01")).unionByName(
        streamed.filter(F.col("loaded_at") >= F.lit("2025-01-01")).filter(F.col("extracted_at") < F.lit("2025-01-01"))
    )
    key = ["coin", "extracted_at", "price_usd", "source"]
    assert sorted(known.select(*key).collect()) == sorted(fixed.select(*key).collect())
