"""Physical plan checks: built-in expressions only in the core tables, filters
reaching the Parquet scan, and one shuffle of the rows for rolling windows."""

from __future__ import annotations

import contextlib
import io
import re

from conftest import data_dir
from pricewell import catalog
from pricewell.operators import marts, series


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_core_tables_run_without_python(spark):
    quotes = catalog._t(spark, data_dir("sf0.001"), "quotes")
    for df in (marts.daily_summary(quotes), series.price_changes(quotes), marts.rolling_analytics(quotes),
               marts.coin_metrics(quotes), marts.top_movers(quotes)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(catalog.recent_daily_history(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(coin), EqualTo(coin,vorantium)]" in text
    assert "ReadSchema: struct<coin:string,price_usd:decimal(20,8),extracted_at:timestamp>" in text


def test_rolling_rows_shuffle_once(spark):
    quotes = catalog._t(spark, data_dir("sf0.001"), "quotes")
    text = plan(marts.rolling_analytics(quotes))
    # one exchange moves the rows, halo included, to their (coin, split)
    # window partitions, from one scan
    assert re.findall(r"Exchange (\w+)\(coin#\d+, _split#\d+L", text) == ["hashpartitioning"]
    assert text.count("Exchange hashpartitioning") == 1 and text.count("quotes.parquet") == 1


def test_lookbacks_reduce_rows_before_the_shuffle(spark):
    quotes = catalog._t(spark, data_dir("sf0.01"), "quotes")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # below silver's size, above the anchors'
    try:
        changes = series.price_changes(quotes)
        changes.collect()
        text = plan(changes)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    lines = text.split("== Initial Plan ==")[0].splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(below) == 2 and all("partial_max_by" in line for line in below)


def test_top_movers_is_a_distributed_top_k(spark):
    text = plan(catalog.top_movers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject(limit=10" in text
