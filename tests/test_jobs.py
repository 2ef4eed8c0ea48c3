"""Sinks and jobs on real Parquet folders: retries, upserts, reruns and the
incremental stream against the full batch refresh.

Payloads are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from helpers import by_key, rows, silver, snapshots, ts
from pricewell.operators import marts
from pricewell.plans import refresh
from pricewell.sources.store import TableStore
from pricewell.streaming import jobs

RUN = "2025-01-01T00:00:00"


def _landed(spark, *items):
    return snapshots(spark, list(items))


def test_bronze_keeps_every_delivery(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    env = _landed(spark, (1, "b", "2024-01-01 00:00:00", "2024-01-01 00:01:00", "not json at all"))
    refresh.load_batch(spark, store, env, "run-1", RUN)
    refresh.load_batch(spark, store, env, "run-2", RUN)
    bronze = rows(store.read("bronze"))
    assert len(bronze) == 2 and all(r["raw_json"] == "not json at all" for r in bronze)
    # a retried batch replaces its own rows instead of adding them again
    refresh.load_batch(spark, store, env, "run-2", RUN)
    assert store.read("bronze").count() == 2


def test_silver_first_write_wins(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    at = "2024-01-01 00:00:00"
    refresh.load_batch(spark, store, _landed(spark, (1, "b", at, "2024-01-01 00:01:00", '{"alpha":{"usd":100}}')),
                       "run-1", RUN)
    refresh.load_batch(
        spark, store,
        _landed(spark, (2, "b", at, "2024-01-01 00:05:00", '{"alpha":{"usd":999},"beta":{"usd":5}}')),
        "run-2", RUN)
    got = by_key(store.read("silver"), "coin")
    assert got["alpha"]["price_usd"] == Decimal(100) and got["beta"]["price_usd"] == Decimal(5)
    # rerunning either batch inserts nothing new
    refresh.load_batch(spark, store, _landed(spark, (2, "b", at, "2024-01-01 00:05:00",
                                                     '{"alpha":{"usd":999},"beta":{"usd":5}}')), "run-3", RUN)
    assert store.read("silver").count() == 2


def test_arrival_order_decides_within_a_batch(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    at = "2024-01-01 00:00:00"
    env = _landed(
        spark,
        (9, "b", at, "2024-01-01 00:09:00", '{"alpha":{"usd":3}}'),
        (5, "b", at, "2024-01-01 00:01:00", '{"alpha":{"usd":1}}'),
        (4, "b", at, "2024-01-01 00:01:00", '{"alpha":{"usd":2}}'),
    )
    refresh.load_batch(spark, store, env, "run-1", RUN)
    assert store.read("silver").first()["price_usd"] == Decimal(2)


def test_upsert_last_write_wins(spark):
    target = spark.createDataFrame([("alpha", 100), ("omega", 7)], "coin string, v int")
    updates = spark.createDataFrame([("alpha", 150), ("beta", 5)], "coin string, v int")
    assert sorted(marts.upsert(target, updates, ["coin"]).collect()) == sorted(
        [("alpha", 150), ("beta", 5), ("omega", 7)])


def test_empty_silver_keeps_gold_and_rolling(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    q = silver(spark, [("alpha", "2024-01-01 00:00:00", 1), ("alpha", "2024-01-02 00:00:00", 2)])
    store.write_batch("silver", q, "import", "extracted_at")
    refresh.rebuild_derived(store, RUN)
    empty = TableStore(spark, os.path.join(scratch_dir, "later"))
    for name in ("latest_prices", "daily_summary", "price_changes", "metrics", "analytics"):
        empty.replace(name, store.read(name))
    refresh.rebuild_derived(empty, RUN)
    assert empty.read("latest_prices").count() == 1
    assert empty.read("daily_summary").count() == 2
    assert empty.read("metrics").count() == 0
    assert empty.read("analytics").count() == 2


def _stream_inputs(spark):
    """Three landing files: a normal one, a re-landed copy with a retry, and
    a late file with an old stamp and a snapshot without a stamp."""
    first = [
        (1, "batch-000", "2024-01-01 00:00:00", "2024-01-01 00:01:00", '{"alpha":{"usd":100},"beta":{"usd":2}}'),
        (2, "fast", "2024-01-01 03:00:00", "2024-01-01 03:01:00", '{"alpha":{"usd":101}}'),
    ]
    second = [
        first[0],
        (3, "batch-000", "2024-01-01 00:00:00", "2024-01-01 00:09:00", '{"alpha":{"usd":555},"beta":{"usd":2}}'),
        (4, "batch-000", "2024-01-01 12:00:00", "2024-01-01 12:01:00", '{"alpha":{"usd":110},"beta":{"usd":0}}'),
    ]
    third = [
        (5, "batch-000", "2023-12-20 12:00:00", "2024-01-02 00:00:00", '{"alpha":{"usd":90},"gamma":{"usd":1}}'),
        (6, "fast", None, "2024-01-02 00:05:00", '{"delta":{"usd":4}}'),
    ]
    return [snapshots(spark, part) for part in (first, second, third)]


def _land(parts, landing, upto):
    for i, part in enumerate(parts[:upto]):
        target = os.path.join(landing, f"part-{i}")
        if not os.path.exists(target):
            part.coalesce(1).write.parquet(target)


@pytest.mark.parametrize("prebuilt", [True, False])
def test_incremental_equals_batch_after_restart(spark, scratch_dir, prebuilt):
    parts = _stream_inputs(spark)
    landing = os.path.join(scratch_dir, "landing")
    base = silver(spark, [("alpha", "2023-12-31 12:00:00", 95), ("zeta", "2023-12-31 00:00:00", 1)])
    base_path = os.path.join(scratch_dir, "quotes")
    base.write.parquet(base_path)

    inc = TableStore(spark, os.path.join(scratch_dir, "inc"))
    refresh.seed_store(inc, base_path)
    if prebuilt:
        # derived tables already built: every batch is applied as a delta;
        # otherwise the first batch builds them
        refresh.rebuild_derived(inc, RUN)
    ckpt = os.path.join(scratch_dir, "ckpt")
    _land(parts, landing, 1)
    jobs.incremental_refresh(spark, inc, landing + "/*", ckpt, max_files_per_trigger=1)
    # restart on the same checkpoint after more files land
    _land(parts, landing, 3)
    jobs.incremental_refresh(spark, inc, landing + "/*", ckpt, max_files_per_trigger=1)

    full = TableStore(spark, os.path.join(scratch_dir, "full"))
    refresh.seed_store(full, base_path)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    refresh.medallion_refresh(spark, full, everything, RUN)

    def stamped(store):
        return {(r["coin"], r["extracted_at"]): r["price_usd"] for r in rows(store.read("silver"))
                if r["coin"] != "delta"}

    assert stamped(inc) == stamped(full)
    assert stamped(inc)[("alpha", ts("2024-01-01 00:00:00"))] == Decimal(100)
    assert stamped(inc)[("alpha", ts("2023-12-20 12:00:00"))] == Decimal(90)
    assert sum(1 for r in rows(inc.read("silver")) if r["coin"] == "delta") == 1
    # every landed row is archived exactly once, the re-landed copy included
    assert inc.read("bronze").count() == 7

    def table(store, name, keys, drop=()):
        out = {}
        for r in rows(store.read(name)):
            if r.get("coin") == "delta":
                continue
            out[tuple(r[k] for k in keys)] = {k: v for k, v in r.items() if k not in drop and k not in keys}
        return out

    for name, keys, drop in (
        ("latest_prices", ["coin"], ["updated_at"]),
        ("price_changes", ["coin"], ["updated_at"]),
        ("daily_summary", ["summary_date", "coin"], []),
        ("metrics", ["coin"], []),
        ("analytics", ["coin", "extracted_at"], []),
    ):
        assert table(inc, name, keys, drop) == table(full, name, keys, drop), name


def test_rerun_changes_only_audit_times(spark, scratch_dir):
    parts = _stream_inputs(spark)
    store = TableStore(spark, scratch_dir)
    refresh.medallion_refresh(spark, store, parts[0], RUN)
    first = sorted(store.read("silver").collect())
    daily = sorted(store.read("daily_summary").collect())
    refresh.medallion_refresh(spark, store, parts[0], RUN)
    assert sorted(store.read("silver").collect()) == first
    assert sorted(store.read("daily_summary").collect()) == daily
    assert store.read("bronze").count() == 2 * parts[0].count()


def test_streams_survive_restarts_and_copies(spark, scratch_dir):
    parts = _stream_inputs(spark)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "counts")
    bronze = os.path.join(scratch_dir, "bronze")
    latest = TableStore(spark, os.path.join(scratch_dir, "latest"))
    for upto in (1, 3):
        _land(parts, landing, upto)
        jobs.stream_validation_counts(spark, landing + "/*", out, os.path.join(scratch_dir, "c1"), 1)
        jobs.stream_bronze_append(spark, landing + "/*", bronze, os.path.join(scratch_dir, "c2"), 1)
        jobs.stream_latest_prices(spark, latest, landing + "/*", os.path.join(scratch_dir, "c3"), 1)
    counts = spark.read.parquet(out)
    assert counts.count() == 6 and counts.select("snapshot_id").distinct().count() == 6
    assert spark.read.parquet(bronze).count() == 7
    got = by_key(latest.read("latest_prices"), "coin")
    assert got["alpha"]["price_usd"] == Decimal(110)
    assert got["beta"]["price_usd"] == Decimal(2)
    assert got["gamma"]["extracted_at"] == ts("2023-12-20 12:00:00")
    assert "delta" in got


def test_a_batch_adds_to_stored_totals_without_reading_silver(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    refresh.medallion_refresh(spark, store, _stream_inputs(spark)[0], RUN)
    late = _landed(spark, (7, "b", "2023-12-01 00:00:00", "2024-01-05 00:00:00", '{"alpha":{"usd":7},"new":{"usd":1}}'))
    result = refresh.load_batch(spark, store, late, "late", RUN)
    read, names = store.read, []
    monkeypatch.setattr(store, "read", lambda name, *a, **k: names.append(name) or read(name, *a, **k))
    refresh.update_totals(store, result)
    assert set(names) == {"totals"}
    assert sorted(store.read("totals").collect()) == sorted(marts.coin_totals(read("silver")).collect())
    # A retry of the loaded batch counts its rows once.
    refresh.update_totals(store, refresh.load_batch(spark, store, late, "late", RUN))
    assert sorted(store.read("totals").collect()) == sorted(marts.coin_totals(read("silver")).collect())


def test_replaying_a_period_leaves_the_rest_of_silver(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    held = silver(spark, [("old", "2023-12-31 00:00:00", 1), ("alpha", "2024-01-01 00:00:00", 666), ("gone", "2024-01-01 06:00:00", 5),
                          ("alpha", "2024-01-03 00:00:00", 8)])
    store.write_batch("silver", held, "import", "extracted_at")
    refresh.rebuild_derived(store, RUN)
    archive = _stream_inputs(spark)[0]
    for _ in range(2):
        refresh.replay_period(store, archive, "2024-01-01T00:00:00", "2024-01-02T00:00:00", RUN)
        assert sorted((r["coin"], r["extracted_at"].isoformat()[:13], int(r["price_usd"])) for r in rows(store.read("silver"))) == [
            ("alpha", "2024-01-01T00", 100), ("alpha", "2024-01-01T03", 101), ("alpha", "2024-01-03T00", 8),
            ("beta", "2024-01-01T00", 2), ("old", "2023-12-31T00", 1)]
    assert store.read("daily_summary").where("coin = 'gone'").count() == 0
    assert store.read("metrics").where("coin = 'alpha'").first()["records_count"] == 3
    before = sorted(store.read("silver").collect())
    refresh.replay_period(store, archive, "2024-01-02T00:00:00", "2024-01-02T00:00:00", RUN)
    assert sorted(store.read("silver").collect()) == before
