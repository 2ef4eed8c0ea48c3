"""Properties over generated inputs: exact rounding of means, and results
that do not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import silver
from pricewell.operators import marts, series

PRICES = st.decimals(min_value=Decimal("0.00000001"), max_value=Decimal("99999999999.99999999"), places=8,
                     allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PRICES, min_size=1, max_size=9), min_size=1, max_size=4))
def test_means_round_half_away_from_zero_exactly(spark, groups):
    rows = []
    for g, prices in enumerate(groups):
        for i, p in enumerate(prices):
            rows.append((f"c{g}", f"2024-01-01 {i:02d}:00:00", p))
    got = {r["coin"]: r["avg_price"] for r in marts.coin_metrics(silver(spark, rows)).collect()}
    for g, prices in enumerate(groups):
        with localcontext() as ctx:
            ctx.prec = 80  # far more digits than rounding to 8 places needs
            exact = (sum(prices) / Decimal(len(prices))).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
        # the same mean on integer units of 1e-8, rounded half up
        num, den = sum(int(p * 10**8) for p in prices), len(prices)
        units = (2 * num + den) // (2 * den)
        assert got[f"c{g}"] == Decimal(units) / Decimal(10**8) == exact, prices


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 2000), PRICES), min_size=1, max_size=40,
                unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 5))
def test_order_and_partitioning_do_not_matter(spark, items, parts):
    start = dt.datetime(2024, 1, 1)
    rows = [(c, (start + dt.timedelta(hours=h)).isoformat(sep=" "), p) for c, h, p in items]
    q = silver(spark, rows)
    shuffled = silver(spark, list(reversed(rows))).repartition(parts)
    for build in (marts.rolling_analytics, series.price_changes, marts.daily_summary):
        a = sorted(build(q).collect())
        b = sorted(build(shuffled).collect())
        assert a == b


def test_positions_are_consecutive_in_order(spark):
    from pyspark.sql import functions as F

    from pricewell.operators.ordering import with_positions

    rows = [(f"c{i:03d}", Decimal(i % 7)) for i in range(300)]  # many ties on price
    df = spark.createDataFrame(rows, "coin string, price decimal(20,8)").repartition(11)
    got = with_positions(df, [F.col("price").desc(), F.col("coin")]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["position"], r["coin"]) for r in got) == [(i + 1, c) for i, (c, _) in enumerate(expected)]
