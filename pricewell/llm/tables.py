"""Reading corpus tables, cutting lineage through shared storage, and the
column expressions for words that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricewell.session import configure, new_run_dir
from pricewell.sources.tables import table_path

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """``<folder>/<name>.parquet``, only the named columns."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back: later steps neither recompute it nor depend on any executor."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))).cast("long")


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """Each row as one column ``row``, besides ``more``: whatever its columns are
    called, no name of a later step can clash.  ``select("row.*")`` unpacks it."""
    return docs.select(F.struct("*").alias("row"), *more)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each of ``rows`` to its group; ``groups`` has one row for each ``key``
    and its number of rows, ``size``.  Both are read twice.

    Groups with a ten-thousandth of all rows or more are at most ten thousand,
    so they are sent to every task, and their rows stay where they are."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * 10_000 >= total
    hot = groups.where(large)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~large), key)
    return rows.join(F.broadcast(hot), key).unionByName(rest)
