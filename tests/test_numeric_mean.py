"""Exact means on both sides of the 64-bit limit."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pricewell.functions.numeric import exact_mean


def test_exact_mean_of_small_and_large_totals(spark):
    cases = [("0.00000001", 2), ("0.00000003", 2), ("0.00000001", 3), ("-0.00000005", 2), ("100", 7), ("-100", 7),
             ("89999999999.99999999", 2), ("90000000000.00000001", 2), ("123456789012345678.00000005", 900000000), (None, 0)]
    rows = spark.createDataFrame([(i, t and Decimal(t), n) for i, (t, n) in enumerate(cases)],
                                 "i int, total decimal(38,8), n long")
    found = {r["i"]: r["mean"] for r in rows.select("i", exact_mean("total", "n").alias("mean")).collect()}
    for i, (total, n) in enumerate(cases):
        expected = None if total is None else (Decimal(total) / n).quantize(Decimal("1E-8"), ROUND_HALF_UP)
        assert found[i] == expected, (total, n)
