"""What one loaded batch changes in the derived tables.

A batch touches a set of (coin, day) pairs and coins.  Instead of rebuilding
every derived table from all of silver, only the rows those keys determine
are recomputed, over the new silver, and then upserted.  A late row, however
old, is handled the same way: its day and the rolling rows from it onwards.
(Metrics, latest prices and lookbacks follow from stored totals, see
``pricewell.plans.refresh``.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.timecols import utc_date
from pricewell.operators.marts import daily_summary, with_rolling_columns
from pricewell.operators.windows import DEFAULT_ROWS_PER_SPLIT

ROLLING_REACH = 30  # rows a rolling value looks at, itself included


def rows_of_touched_days(silver: DataFrame, touched: DataFrame) -> DataFrame:
    """Silver rows on touched (coin, summary_date) pairs."""
    return silver.join(
        touched.select("coin", "summary_date").distinct(),
        (silver["coin"] == touched["coin"]) & (utc_date(silver["extracted_at"]) == touched["summary_date"]),
        "left_semi",
    )


def daily_summary_delta(silver: DataFrame, touched: DataFrame) -> DataFrame:
    """Daily summary rows of the touched pairs, recomputed over ``silver``."""
    return daily_summary(rows_of_touched_days(silver, touched))


def rolling_delta(silver: DataFrame, inserted: DataFrame,
                  rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Rolling analytics rows that ``inserted`` can change, recomputed over ``silver``.

    For each coin with an inserted row, every row from its earliest inserted
    time onwards changes.  Their frames reach back at most 29 rows, so only
    the newest 29 rows before that time are read in addition (a per-coin
    limit applied before the shuffle), and those context rows are dropped
    from the result.
    """
    starts = inserted.groupBy("coin").agg(F.min("extracted_at").alias("_from"))
    rows = silver.select("coin", "price_usd", "extracted_at").join(starts, "coin")
    after = rows.filter(F.col("extracted_at") >= F.col("_from"))
    newest_first = Window.partitionBy("coin").orderBy(F.col("extracted_at").desc())
    before = (
        rows.filter(F.col("extracted_at") < F.col("_from"))
        .withColumn("_rk", F.row_number().over(newest_first))
        .filter(F.col("_rk") < ROLLING_REACH)
        .drop("_rk")
    )
    scope = after.unionByName(before)
    rolled = with_rolling_columns(scope, rows_per_split)
    return rolled.filter(F.col("extracted_at") >= F.col("_from")).drop("_from")
