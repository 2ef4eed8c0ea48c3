"""Split series give the same answers as one window per series."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from helpers import silver
from pricewell.operators import marts, reports


def _series(spark):
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 1)
    # one busy series with bursts and a long outage, and a few sparse ones
    t = start
    for i in range(400):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 30, 240]))
        if i == 200:
            t += dt.timedelta(days=20)
        rows.append(("busy", t.isoformat(sep=" "), Decimal(rnd.randint(1, 10**6)) / 1000))
    for coin in ("a", "b", "c"):
        t = start
        for _ in range(rnd.randint(1, 40)):
            t += dt.timedelta(hours=rnd.choice([12, 24, 36]))
            rows.append((coin, t.isoformat(sep=" "), Decimal(rnd.randint(1, 10**6)) / 1000))
    return silver(spark, rows)


def test_row_frames_match_unsplit(spark):
    q = _series(spark)
    split = {(r["coin"], r["extracted_at"]): r for r in marts.rolling_analytics(q, rows_per_split=37).collect()}
    whole = {(r["coin"], r["extracted_at"]): r for r in marts.rolling_analytics(q, rows_per_split=10**9).collect()}
    assert split.keys() == whole.keys() and len(whole) == q.count()
    for k, r in whole.items():
        for c in ("daily_return", "ma_7", "ma_30", "volatility_7", "volatility_30"):
            a, b = r[c], split[k][c]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a)), (k, c, a, b)


def test_grid_and_gaps_do_not_depend_on_splits(spark):
    q = _series(spark)
    a = reports.fetch_gaps(q, 1, rows_per_split=31).collect()
    b = reports.fetch_gaps(q, 1, rows_per_split=10**9).collect()
    assert sorted(a) == sorted(b) and a
    g1 = reports.asof_price_grid(q, 6, "2024-01-01T00:00:00", rows_per_split=31).collect()
    g2 = reports.asof_price_grid(q, 6, "2024-01-01T00:00:00", rows_per_split=10**9).collect()
    assert sorted(g1) == sorted(g2) and g1
