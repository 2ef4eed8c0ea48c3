"""Payload handling: flattening, validation, fatal snapshots and counts.

All payloads here are made up for the tests; they mimic a price API's
responses, including error bodies and malformed text.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import by_key, snapshots, ts
from pricewell.operators import snapshots as P

RUN = "2025-01-01T00:00:00"

CASES = {
    1: '{"alpha":{"usd":100.5},"beta":{"usd":1.234e-5}}',
    2: '{"alpha":{"usd":1},"beta":{},"gamma":{"usd":null},"delta":{"usd":0},"eps":{"usd":-3},"":{"usd":5},"zeta":{"eur":2}}',
    3: '{"alpha":{"usd":1.123456785},"beta":{"usd":5e-9}}',
    4: '{"alpha":{"usd":1},"alpha":{"usd":2}}',
    5: '{"status":{"error_code":429}}',
    6: "{}",
    7: '{"alpha":{"usd":1},"beta":{"usd":4e-9}}',
    8: '{"alpha":{"usd":1},"beta":{"usd":1e12}}',
    9: '{"alpha":{"usd":1},"beta":{"usd":"2.5"}}',
    10: '{"alpha":{"usd":1},"beta":5}',
    11: "<html>",
    12: "",
    13: '{"alpha":{"usd":1}',
    14: "[1, 2]",
    15: '{" Alpha ":{"usd":3, "usd_market_cap": 1e9},"omega":{"usd":true},"psi":{"usd":[1]}}',
}


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(i, "batch-000", f"2024-01-0{1 + i % 9} 00:00:00", f"2024-01-0{1 + i % 9} 00:01:00", raw)
            for i, raw in CASES.items()]
    # A file landed twice: an exact copy of snapshot 1.
    rows.append(rows[0])
    return snapshots(spark, rows)


def test_flatten_kinds_and_exact_prices(landed):
    flat = by_key(P.flatten_snapshot(landed), "snapshot_id", "coin")
    assert flat[(1, "alpha")]["price"] == Decimal("100.5")
    assert flat[(1, "beta")]["price"] == Decimal("0.00001234")
    assert flat[(2, "beta")]["price_kind"] == "missing"
    assert flat[(2, "gamma")]["price_kind"] == "null"
    assert flat[(2, "zeta")]["price_kind"] == "missing"
    assert flat[(4, "alpha")]["price"] == Decimal(2)  # last occurrence wins
    assert flat[(9, "beta")]["price_kind"] == "text"
    assert flat[(10, "beta")]["price_kind"] == "not_object"
    assert flat[(15, " Alpha ")]["price"] == Decimal(3)
    assert flat[(15, "omega")]["price_kind"] == "other"
    assert flat[(15, "psi")]["price_kind"] == "other"
    assert not any(sid in (6, 11, 12, 13, 14) for sid, _ in flat)
    # the landed copy does not double the entries
    assert P.flatten_snapshot(landed).count() == len(flat)


def test_validation_counts(landed):
    counts = by_key(P.validation_counts(landed), "snapshot_id")
    assert (counts[2]["entries"], counts[2]["valid"], counts[2]["rejected"]) == (7, 1, 6)
    assert (counts[5]["entries"], counts[5]["valid"], counts[5]["rejected"]) == (1, 0, 1)
    assert counts[6]["entries"] == 0 and not counts[6]["fatal"]
    for c in counts.values():
        assert c["valid"] + c["rejected"] == c["entries"]
    assert len(counts) == len(CASES)


def test_fatal_reasons(landed):
    fatal = {r["snapshot_id"]: r["reason"] for r in P.fatal_snapshots(landed).collect()}
    assert fatal == {
        7: "rounds_to_zero",
        8: "overflow",
        9: "bad_entry",
        10: "bad_entry",
        11: "not_json",
        12: "not_json",
        13: "not_json",
        14: "not_object",
        15: "bad_entry",
    }


def test_rejected_reasons(landed):
    rejected = {(r["snapshot_id"], r["coin"]): r["reason"] for r in P.rejected_rows(landed).collect()}
    assert rejected[(2, "beta")] == "no_price"
    assert rejected[(2, "gamma")] == "no_price"
    assert rejected[(2, "delta")] == "not_positive"
    assert rejected[(2, "eps")] == "not_positive"
    assert rejected[(2, "")] == "empty_coin"
    assert rejected[(5, "status")] == "no_price"
    assert rejected[(10, "beta")] == "bad_type"
    assert (1, "alpha") not in rejected and (15, " Alpha ") not in rejected


def test_watchlist_selection(spark, landed):
    watch = spark.createDataFrame(
        [("alpha", "usd", ts("2023-01-01 00:00:00")), ("beta", "USD", ts("2023-01-01 00:00:00")),
         ("alpha", "usd", ts("2023-01-02 00:00:00")), ("gamma", None, ts("2023-01-01 00:00:00"))],
        "coin string, vs_currency string, added_at timestamp",
    )
    picked = P.select_watchlist(landed, watch, "usd").collect()
    assert {r["coin"] for r in picked} == {"alpha"}
    assert len(picked) == len({r["snapshot_id"] for r in picked})


def test_json_lines_landing(spark, scratch_dir):
    import json
    import os

    from pricewell.sources.tables import read_snapshots

    # made-up envelopes: one with the payload as text, one with it nested
    lines = [
        {"snapshot_id": 1, "feed": "batch-000", "extracted_at": "2024-01-01T00:00:00Z",
         "received_at": "2024-01-01T00:01:00Z", "raw_json": '{"alpha":{"usd":1.5}}'},
        {"snapshot_id": 2, "feed": "fast", "extracted_at": None,
         "received_at": "2024-01-01T00:02:00Z", "raw_json": {"beta": {"usd": 2}}},
    ]
    path = os.path.join(scratch_dir, "landed.jsonl")
    with open(path, "w") as out:
        out.write("\n".join(json.dumps(line) for line in lines))
    landed = read_snapshots(spark, path, fmt="json")
    flat = by_key(P.flatten_snapshot(landed), "snapshot_id", "coin")
    assert flat[(1, "alpha")]["price"] == Decimal("1.5")
    assert flat[(2, "beta")]["price"] == Decimal(2)
    assert landed.filter("extracted_at IS NULL").count() == 1


def test_numbers_with_an_exponent_keep_every_digit(spark):
    # Made-up payloads.
    body = ('{"a":{"usd":12345678901.12345678E0,"cap":1e12},"b":{"usd": 1e-08 },"c, 2e5, \\" d":{"usd":2.5E+1},'
            '"e":{"usd":"1e5"},"f":{"usd":1E400}}')
    env = snapshots(spark, [(1, "x", None, "2024-01-01 00:00:00", body), (2, "x", None, "2024-01-01 00:00:00", '{"a":{"usd":01e5}}')])
    got = {r["coin"]: (r["price_kind"], r["price"]) for r in P.flatten_snapshot(env).collect()}
    assert got == {"a": ("number", Decimal("12345678901.12345678")), "b": ("number", Decimal("1e-8")),
                   'c, 2e5, " d': ("number", Decimal(25)), "e": ("text", None), "f": ("number", None)}
