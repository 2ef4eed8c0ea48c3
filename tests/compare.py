"""Compare a Spark result with DuckDB reference SQL over the same input folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType

TABLES = ("snapshots", "quotes", "watchlist", "latest_mart", "changes_mart", "daily_mart", "history")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.unix_micros(c).alias(f.name) if isinstance(f.dataType, TimestampType) else c)
    out = df.select(*cols)
    return out.columns, [tuple(_norm(v) for v in row) for row in out.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, decimal.Decimal):
        # one spelling per value, so that rows sort the same on both sides
        return v.normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(1e-12, 1e-9 * max(abs(a), abs(b)))
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def _sort_key(row, float_idx):
    return tuple("" if i in float_idx else repr(v) for i, v in enumerate(row))


def compare(df: DataFrame, folder: str, sql: str, float_cols: set[str] | None = None) -> list[str]:
    """Differences between ``df`` and the SQL result; empty when they match."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if s_cols != d_cols:
        return [f"columns differ: spark {s_cols} vs sql {d_cols}"]
    if float_cols is None:
        float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    float_idx = {i for i, c in enumerate(s_cols) if c in float_cols}
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_sorted = sorted(s_rows, key=lambda r: _sort_key(r, float_idx))
    d_sorted = sorted(d_rows, key=lambda r: _sort_key(r, float_idx))
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {a}\n  sql   {b}")
            if len(problems) > 5:
                break
    return problems
