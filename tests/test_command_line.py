"""Runs from the command line that share one folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricewell.__main__ import main


def test_runs_build_on_the_stored_tables(spark, tmp_path):
    # Two made-up deliveries, a day apart.
    for day, price in ((1, 2), (2, 3)):
        at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        spark.createDataFrame([(day, "fast", at, at, f'{{"a": {{"usd": {price}}}}}')],
                              "snapshot_id long, feed string, extracted_at timestamp, received_at timestamp, raw_json string"
                              ).write.parquet(f"{tmp_path}/{day}/snapshots.parquet")
        main(["medallion_refresh", f"{tmp_path}/{day}", "--store", f"{tmp_path}/store", "--run-time", f"2024-01-0{day}T01:00:00",
              "--out", f"{tmp_path}/silver{day}"])
    assert spark.read.parquet(f"{tmp_path}/silver2").count() == 2
    main(["latest_prices", "--store", f"{tmp_path}/store", "--out", f"{tmp_path}/latest"])
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/latest").select("coin", F.col("price_usd").cast("int")).collect()] == [("a", 3)]


def test_scheduled_runs_load_only_new_files_and_a_damaged_day_is_replayed(spark, tmp_path):
    # Made-up deliveries, one file a day.
    store, landed = f"{tmp_path}/store", f"{tmp_path}/landed/snapshots.parquet"

    def rows(name, *more):
        out = f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}"
        main([name, *more, "--store", store, "--out", out])
        return spark.read.parquet(out)

    for day, price in ((1, 2), (2, 3), (3, 6)):
        at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        spark.createDataFrame([(day, "fast", at, at, f'{{"a": {{"usd": {price}}}, "b": {{"usd": 4}}}}')],
                              "snapshot_id long, feed string, extracted_at timestamp, received_at timestamp, raw_json string"
                              ).write.mode("append").parquet(landed)
        if day > 1:
            assert rows("incremental_refresh", f"{tmp_path}/landed").count() == 2 * day
            # Files that an earlier run has loaded are not archived again.
            assert rows("bronze").count() == day
    assert [(r["coin"], int(r["price_usd"])) for r in rows("mart_price_ranking").orderBy("position").collect()] == [("a", 6), ("b", 4)]
    assert rows("mart_top_movers").orderBy("position").first()["change_24h_pct"] == 100
    repaired = rows("replay_period", "--start", "2024-01-02", "--end", "2024-01-03", "--run-time", "2024-02-01")
    assert repaired.count() == 6 and repaired.where("loaded_at = '2024-02-01'").count() == 2
    assert rows("metrics").where("coin = 'a'").first()["records_count"] == 3
