"""Payload texts that hold more than one value, stream identity and long rankings.

All payloads are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import by_key, snapshots
from pricewell.operators import snapshots as P
from pricewell.operators.ordering import with_positions
from pricewell.sources.store import TableStore
from pricewell.streaming import jobs


def test_only_one_json_value_is_a_payload(spark):
    texts = ['{"a":{"usd":1}}', ' {"a":{"usd":1}} ', '{"a":{"usd":1}} x', '{"a":{"usd":1}}{"b":{"usd":2}}', '{"a":{"usd":1}}]',
             '{"a":{"usd":1}},0]', "null", "5", "", "[1]", '{"a":{"usd":0.0000000049999999999999999999}}', None]
    df = snapshots(spark, [(i, "f", "2024-01-01 00:00:00", "2024-01-01 00:00:00", t) for i, t in enumerate(texts)])
    found = by_key(P.parse_snapshots(df).select("snapshot_id", "payload_kind", "fatal_reason"), "snapshot_id")
    kinds = [found[i]["payload_kind"] for i in range(len(texts))]
    assert kinds == ["object"] * 2 + ["not_json"] * 4 + ["not_object"] * 2 + ["not_json", "not_object", "object", "not_json"]
    assert found[10]["fatal_reason"] == "rounds_to_zero"


def test_streams_with_their_own_checkpoints_keep_each_others_rows(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    for i, coin in enumerate(("one", "two")):
        landing = os.path.join(scratch_dir, coin)
        snapshots(spark, [(i, "f", "2024-01-01 00:00:00", "2024-01-01 00:00:00", f'{{"{coin}":{{"usd":1}}}}')]).write.parquet(landing)
        jobs.incremental_refresh(spark, store, landing, os.path.join(scratch_dir, f"checkpoint-{coin}"))
    assert {r["coin"] for r in store.read("silver").collect()} == {"one", "two"}
    assert store.read("bronze").count() == 2


def test_positions_are_unique_in_long_tables(spark):
    table = spark.range(200_000).select(F.xxhash64("id").alias("value"), F.current_timestamp().alias("extracted_at"))
    placed = with_positions(table, [F.desc("value")])
    assert placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (200_000, 1, 200_000)
