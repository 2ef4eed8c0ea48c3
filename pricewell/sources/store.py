"""Where the service keeps its tables, and how each kind of table is written.

Nothing is ever overwritten or deleted.  Every write goes to a new folder
with a unique name, and becomes part of its table only when a line naming it
is appended to the store's commit log (``_log``, small JSON files written
through Spark).  Readers follow the log, so they never see a half-written
folder, and a retried write simply supersedes the earlier attempt.  Inside
``transaction()`` the lines of several writes are appended together, so a
loaded batch appears in all its tables at once, or in none.

* bronze, silver and the quarantine tables are append-only: each load is a
  named batch, written partitioned by the UTC month of its event time so that
  reads of a time range prune folders.  Writing a batch name again (a retry)
  replaces that batch's earlier attempt in the log, so rows never double.
* the per-coin marts and metrics are small: each write is a whole new
  version.
* the daily summary and rolling analytics grow with history, so they are
  tracked per UTC month: a merge writes new folders only for the months it
  touches and the log points those months at them; a replace starts a new
  generation of all months.

A time range of an append-only table can be replaced: a log line voids the
rows of that range in everything committed before it, and a new batch takes
their place.

One writer per table is assumed, as with a scheduled job.  Superseded folders
stay where they are; removing them is left to the storage's own retention.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from pricewell.functions.timecols import in_months, month_text, to_micros, ts_lit
from pricewell.schemas import (
    ANALYTICS,
    BRONZE,
    CHANGES_MART,
    COIN_TOTALS,
    DAILY_SUMMARY,
    FATAL,
    LATEST_MART,
    METRICS,
    REJECTED,
    SILVER,
    VALIDATION_COUNTS,
)
from pricewell.sources.tables import materialize

DATE_PARTITION = "event_month"
BATCH = "batch"

SCHEMAS: dict[str, StructType] = {
    "bronze": BRONZE,
    "silver": SILVER,
    "latest_prices": LATEST_MART,
    "daily_summary": DAILY_SUMMARY,
    "price_changes": CHANGES_MART,
    "metrics": METRICS,
    "totals": COIN_TOTALS,
    "analytics": ANALYTICS,
    "validation_counts": VALIDATION_COUNTS,
    "rejected_entries": REJECTED,
    "fatal_snapshots": FATAL,
}

# Tables written batch by batch and never rewritten.
APPEND_ONLY = ("bronze", "silver", "validation_counts", "rejected_entries", "fatal_snapshots")

# Derived tables that grow with history, tracked per UTC month of the named column.
PARTITIONED = {"daily_summary": "summary_date", "analytics": "extracted_at"}

LOG_SCHEMA = "seq long, table string, kind string, batch string, folder string, month string, full boolean"
LOG_FIELDS = ("seq", "table", "kind", "batch", "folder", "month", "full")


def _without(rows: DataFrame, voids: tuple) -> DataFrame:
    for column, start, end in voids:
        rows = rows.filter((F.col(column) < ts_lit(start)) | (F.col(column) >= ts_lit(end)))
    return rows


def _month(schema: StructType, column: str):
    """UTC month (``yyyy-MM``) of a date or timestamp column."""
    from pricewell.functions.timecols import utc_date

    day = F.col(column) if isinstance(schema[column].dataType, DateType) else utc_date(column)
    return month_text(day)


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _empty(spark: SparkSession, schema: StructType, extra: list[str] = ()) -> DataFrame:
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields] + [(k, "string") for k in extra]
    return spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in fields))


class TableStore:
    """Tables of the service under one root folder (local path or URI)."""

    def __init__(self, spark: SparkSession, root: str):
        from pricewell.session import configure, shared_dir

        self.spark = configure(spark)
        self.root = root.rstrip("/")
        # The log, read once per store and kept current by _commit (one
        # writer per table); lines of an open transaction wait in _pending.
        self._entries: list[dict] | None = None
        self._pending: list[tuple] | None = None
        # Merges and loads checkpoint into the shared folder.
        shared_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- commit log ------------------------------------------------------------
    @contextmanager
    def transaction(self):
        """Make every write inside the block visible together when it ends;
        if the block fails, none of them becomes visible."""
        if self._pending is not None:
            yield self
            return
        self._pending = []
        try:
            yield self
        except BaseException:
            self._entries = None  # forget the uncommitted lines
            raise
        else:
            if self._pending:
                self._append_log(self._pending)
        finally:
            self._pending = None

    def _append_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")

    def _commit(self, name: str, records: list[dict]) -> None:
        # Strictly increasing even if the clock steps back.
        previous = [r["seq"] for r in self._all_entries()]
        seq = max([time.time_ns() // 1000] + [s + 1 for s in previous])
        rows = [
            (seq, name, r["kind"], r.get("batch"), r.get("folder"), r.get("month"), bool(r.get("full", False)))
            for r in records
        ]
        self._all_entries().extend(dict(zip(LOG_FIELDS, row)) for row in rows)
        if self._pending is not None:
            self._pending.extend(rows)
        else:
            self._append_log(rows)

    def _all_entries(self) -> list[dict]:
        if self._entries is None:
            try:
                found = [r.asDict() for r in self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").collect()]
            except AnalysisException as err:
                if not _missing(err):
                    raise
                found = []
            self._entries = sorted(found, key=lambda r: r["seq"])
        return self._entries

    def _log(self, name: str) -> list:
        return [r for r in self._all_entries() if r["table"] == name]

    def current_version(self, name: str) -> int:
        """Number of versions written of a whole-table derived table (0: never)."""
        return sum(1 for r in self._log(name) if r["kind"] == "version")

    # -- reading -------------------------------------------------------------
    def _read_folders(self, base: str, folders: list[str], schema: StructType, keep: list[str] = ()) -> DataFrame:
        if not folders:
            return _empty(self.spark, schema, list(keep))
        # Partition columns are discovered from the folder names; a batch that
        # wrote no rows has no files and contributes nothing.
        df = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        extra = [F.col(k).cast("string").alias(k) if k in df.columns else F.lit(None).cast("string").alias(k)
                 for k in keep]
        return df.select(*schema.fieldNames(), *extra)

    def _batches(self, name: str) -> dict[str, str]:
        """Current folder of every committed batch (the latest attempt wins)."""
        current = {}
        for r in self._log(name):
            if r["kind"] == "batch":
                current[r["batch"]] = r["folder"]
        return current

    def _months(self, name: str) -> dict[str, str]:
        """Current folder of every month of a month-tracked table."""
        entries = [r for r in self._log(name) if r["kind"] == "months"]
        full = [r["seq"] for r in entries if r["full"]]
        start = max(full) if full else None
        current = {}
        for r in entries:
            if start is not None and r["seq"] < start:
                continue
            if r["month"] is not None:
                current[r["month"]] = r["folder"]
        return current

    def _kept(self, name: str) -> dict[str, tuple]:
        """For each folder of an append-only table, the ranges voided after it
        was written, as ``(column, start, end)`` in microseconds."""
        found, voids = {}, ()
        for r in reversed(self._log(name)):
            if r["kind"] == "void":
                column, start, end = r["folder"].split(":")
                voids = (*voids, (column, int(start), int(end)))
            else:
                found.setdefault(r["folder"], voids)
        return found

    def void(self, name: str, column: str, start, end) -> None:
        """Take the rows with ``start <= column < end`` out of an append-only
        table.  Batches written from now on are not affected."""
        self._commit(name, [{"kind": "void", "folder": f"{column}:{to_micros(start)}:{to_micros(end)}"}])

    def holds_batch(self, name: str, batch: str) -> bool:
        return batch in self._batches(name)

    def attached(self, name: str) -> list[str]:
        """Paths of existing Parquet data adopted into an append-only table."""
        return sorted({r["folder"] for r in self._log(name) if r["kind"] == "attach"})

    def attach(self, name: str, path: str) -> None:
        """Adopt existing Parquet data (same columns) as part of an append-only
        table, in place, without copying it."""
        self._commit(name, [{"kind": "attach", "folder": path}])

    def read(self, name: str, exclude_batch: str | None = None, months: list[str] | None = None,
             month_of: str | None = None) -> DataFrame:
        """Current contents of a table; empty with its schema when never written.

        For an append-only table, ``exclude_batch`` leaves out one batch, so a
        retried batch is computed against the table as it was before it, and
        ``months`` (``yyyy-MM`` of the column ``month_of`` that the table is
        partitioned by) keeps only those month folders."""
        schema = SCHEMAS[name]
        if name in APPEND_ONLY:
            batches = {b: f for b, f in sorted(self._batches(name).items()) if b != exclude_batch}
            kept = self._kept(name)
            df = None
            # Folders that the same repairs followed are read together.
            for voids in sorted({kept[f] for f in batches.values()}) or [()]:
                folders = [f for f in batches.values() if kept[f] == voids]
                part = self._read_folders(self.path(name), folders, schema, keep=[DATE_PARTITION])
                if months is not None:
                    part = part.filter(F.col(DATE_PARTITION).isin(months))
                part = _without(part.select(*schema.fieldNames()), voids)
                df = part if df is None else df.unionByName(part)
            for path in self.attached(name):
                extra = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
                if months is not None:
                    extra = extra.filter(in_months(month_of, months))
                df = df.unionByName(_without(extra, kept[path]))
            return df
        if name in PARTITIONED:
            folders = [f"{folder}/{DATE_PARTITION}={m}" for m, folder in sorted(self._months(name).items())
                       if months is None or m in months]
            return self._read_folders(f"{self.path(name)}/data", folders, schema)
        versions = [r["folder"] for r in self._log(name) if r["kind"] == "version"]
        return self._read_folders(self.path(name), versions[-1:], schema)

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """The rows one batch wrote to an append-only table."""
        folder = self._batches(name).get(batch)
        return self._read_folders(self.path(name), [folder] if folder else [], SCHEMAS[name])

    # -- writing -------------------------------------------------------------
    def write_batch(self, name: str, rows: DataFrame, batch: str, date_col: str) -> None:
        """Write one named batch of an append-only table, partitioned by the
        UTC month of ``date_col``.  Writing the same batch again supersedes the
        earlier attempt, so a retried batch never adds its rows twice; a new
        batch name adds."""
        from pricewell.functions.timecols import utc_date

        schema = SCHEMAS[name]
        month = month_text(utc_date(date_col))
        out = rows.select(*schema.fieldNames()).withColumn(DATE_PARTITION, month)
        folder = f"{BATCH}={batch}/attempt={uuid.uuid4().hex}"
        out.write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(f"{self.path(name)}/{folder}")
        self._commit(name, [{"kind": "batch", "batch": batch, "folder": folder}])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the whole contents of a derived table with ``rows``.

        ``rows`` may be computed from the current contents: the new folders
        are separate from the ones being read."""
        schema = SCHEMAS[name]
        if name in PARTITIONED:
            self._write_months(name, rows, full=True)
            return
        folder = f"v={uuid.uuid4().hex}"
        rows.select(*schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.path(name)}/{folder}")
        self._commit(name, [{"kind": "version", "folder": folder}])

    def merge(self, name: str, updates: DataFrame, keys: list[str]) -> None:
        """Upsert ``updates`` by ``keys``: they replace rows with the same key,
        other rows stay (last write wins).

        A month-tracked table rewrites only the months that the updates fall
        in: the old rows of those months minus the replaced keys, plus the
        updates.  Re-running a merge gives the same table."""
        schema = SCHEMAS[name]
        if name not in PARTITIONED:
            updates = materialize(updates, "updates")
            current = self.read(name)
            kept = current.join(updates.select(*keys), keys, "left_anti")
            self.replace(name, kept.select(*updates.columns).unionByName(updates))
            return
        if not self._months(name):
            # Nothing to merge with yet: the updates are the table.
            self._write_months(name, updates, full=True)
            return
        updates = materialize(updates.select(*schema.fieldNames()), "updates")
        months = [r[0] for r in updates.select(_month(schema, PARTITIONED[name])).distinct().collect()]
        if not months:
            return
        old = self.read(name, months=months)
        kept = old.join(updates.select(*keys), keys, "left_anti")
        self._write_months(name, kept.unionByName(updates), full=False, months=months)

    def _written_months(self, folder: str) -> list[str]:
        """Months present in a freshly written folder, from its file names
        (a listing, no job); bounded by the calendar."""
        try:
            files = self.spark.read.parquet(folder).inputFiles()
        except AnalysisException as err:
            if _missing(err):
                return []
            raise
        marker = f"/{DATE_PARTITION}="
        return sorted({f.split(marker, 1)[1].split("/", 1)[0] for f in files if marker in f})

    def _write_months(self, name: str, rows: DataFrame, full: bool, months: list[str] | None = None) -> None:
        schema = SCHEMAS[name]
        out = rows.select(*schema.fieldNames()).withColumn(DATE_PARTITION, _month(schema, PARTITIONED[name]))
        folder = f"gen={uuid.uuid4().hex}"
        target = f"{self.path(name)}/data/{folder}"
        out.write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(target)
        if months is None:
            months = self._written_months(target)
        records = [{"kind": "months", "folder": folder, "month": m, "full": full} for m in months]
        if full and not records:
            records = [{"kind": "months", "folder": folder, "month": None, "full": True}]
        self._commit(name, records)
