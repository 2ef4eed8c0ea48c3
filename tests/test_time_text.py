"""Months as text, by which tables are laid out."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewell.functions.timecols import month_text


def test_month_text_is_the_formatted_month(spark):
    days = spark.sql("select explode(array(date'0987-01-31', date'1969-12-31', date'2024-02-29', null)) as day")
    found = days.select(month_text(F.col("day")).alias("a"), F.date_format("day", "yyyy-MM").alias("b")).collect()
    assert [r["a"] for r in found] == [r["b"] for r in found] == ["0987-01", "1969-12", "2024-02", None]
