"""Consecutive positions in a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned by the order (Spark samples the bounds) and
checkpointed, because a second evaluation may draw other bounds.  Each
partition then numbers its own rows, and a prefix sum over the per-partition
counts (one row per partition) turns local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import shared_dir

def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows by ``order`` (a total order)."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_pid", "_rn", "_off")
    )
