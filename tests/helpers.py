"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricewell.schemas import SILVER, SNAPSHOTS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def snapshots(spark: SparkSession, rows) -> DataFrame:
    """Rows of (snapshot_id, feed, extracted_at, received_at, raw_json)."""
    return spark.createDataFrame(
        [(sid, feed, ts(ext) if ext else None, ts(rec), raw) for sid, feed, ext, rec, raw in rows], SNAPSHOTS
    )


def silver(spark: SparkSession, rows, source: str = "pricefeed", loaded: str = "2024-02-01 00:00:00") -> DataFrame:
    """Rows of (coin, extracted_at, price)."""
    return spark.createDataFrame(
        [(coin, Decimal(str(price)), source, ts(at), ts(loaded)) for coin, at, price in rows], SILVER
    )


def aware(value):
    """Collected timestamps are naive local times; make them aware UTC values."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.astimezone(UTC)
    return value


def rows(df: DataFrame) -> list[dict]:
    return [{k: aware(v) for k, v in r.asDict().items()} for r in df.collect()]


def by_key(df: DataFrame, *keys: str) -> dict:
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows(df)}
