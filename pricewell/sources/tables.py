"""Readers for the input tables, always with a declared schema, and
intermediate tables in shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricewell.schemas import SNAPSHOTS, TABLES
from pricewell.session import configure, new_run_dir


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back: later steps neither recompute it nor depend on any executor, and
    Spark knows its size when it plans a join."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed snapshot envelopes, one row per delivered envelope.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines with the envelope fields,
    the payload kept as a string).  The payload is never inferred from: its
    keys are data.
    """
    configure(spark)
    reader = spark.read.schema(SNAPSHOTS)
    return reader.json(path) if fmt == "json" else reader.parquet(path)
