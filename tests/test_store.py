"""The table store: batches, versions and month-tracked merges."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from helpers import silver
from pricewell.schemas import DAILY_SUMMARY
from pricewell.sources.store import TableStore


def _days(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), c, Decimal(v), Decimal(v), Decimal(v), 0.0, 1) for d, c, v in rows],
        DAILY_SUMMARY,
    )


def _files(root):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs)


def test_retried_batch_supersedes_and_keeps_files(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write_batch("silver", silver(spark, [("a", "2024-01-01 00:00:00", 1)]), "b1", "extracted_at")
    before = _files(scratch_dir)
    store.write_batch("silver", silver(spark, [("a", "2024-01-01 00:00:00", 2)]), "b1", "extracted_at")
    assert [r["price_usd"] for r in store.read("silver").collect()] == [Decimal(2)]
    # nothing written earlier was removed
    assert set(before) <= set(_files(scratch_dir))
    store.write_batch("silver", silver(spark, [("b", "2024-02-01 00:00:00", 3)]), "b2", "extracted_at")
    assert store.read("silver").count() == 2
    assert store.read("silver", exclude_batch="b2").count() == 1
    assert store.read("silver", months=["2024-02"], month_of="extracted_at").count() == 1
    # a fresh store on the same folder sees the same committed state
    assert TableStore(spark, scratch_dir).read("silver").count() == 2


def test_month_merge_rewrites_only_touched_months(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    keys = ["summary_date", "coin"]
    store.merge("daily_summary", _days(spark, [("2024-01-05", "a", 1), ("2024-02-05", "a", 2)]), keys)
    store.merge("daily_summary", _days(spark, [("2024-02-05", "a", 5), ("2024-02-06", "b", 6)]), keys)
    got = {(str(r["summary_date"]), r["coin"]): r["avg_price"] for r in store.read("daily_summary").collect()}
    assert got == {("2024-01-05", "a"): 1, ("2024-02-05", "a"): 5, ("2024-02-06", "b"): 6}
    assert set(store._months("daily_summary")) == {"2024-01", "2024-02"}
    # the January folder was not rewritten by the February merge
    folders = {m: f for m, f in store._months("daily_summary").items()}
    assert folders["2024-01"] != folders["2024-02"]
    # a replace starts over: months it does not write disappear
    store.replace("daily_summary", _days(spark, [("2024-03-01", "c", 7)]))
    assert [(str(r["summary_date"]), r["coin"]) for r in store.read("daily_summary").collect()] == [("2024-03-01", "c")]
    store.replace("daily_summary", _days(spark, []))
    assert store.read("daily_summary").count() == 0


def test_versions_and_upsert(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    latest = spark.createDataFrame(
        [("a", Decimal(1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
        "coin string, price_usd decimal(20,8), extracted_at timestamp, updated_at timestamp",
    )
    assert store.current_version("latest_prices") == 0
    store.replace("latest_prices", latest)
    update = latest.selectExpr("'b' AS coin", "price_usd", "extracted_at", "updated_at")
    store.merge("latest_prices", update, ["coin"])
    assert store.current_version("latest_prices") == 2
    assert sorted(r["coin"] for r in store.read("latest_prices").collect()) == ["a", "b"]


def test_failed_transaction_leaves_nothing_visible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = silver(spark, [("a", "2024-01-01 00:00:00", 1)])
    try:
        with store.transaction():
            store.write_batch("silver", rows, "b1", "extracted_at")
            store.write_batch("bronze", spark.createDataFrame([], "snapshot_id long, feed string, "
                              "extracted_at timestamp, received_at timestamp, raw_json string, "
                              "loaded_at timestamp"), "b1", "received_at")
            raise RuntimeError("interrupted before the end of the batch")
    except RuntimeError:
        pass
    assert store.read("silver").count() == 0
    assert TableStore(spark, scratch_dir).read("silver").count() == 0
    with store.transaction():
        store.write_batch("silver", rows, "b1", "extracted_at")
    assert TableStore(spark, scratch_dir).read("silver").count() == 1
