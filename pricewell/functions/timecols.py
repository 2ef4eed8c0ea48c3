"""UTC time arithmetic on exact microsecond counts.

Day and bucket boundaries are computed from ``unix_micros`` so that they do
not depend on the session time zone, and lookbacks subtract elapsed time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    return F.unix_micros(col_of(ts))


def floor_micros(us: Column, step_us: int, origin_us: int = 0) -> Column:
    """Greatest ``origin + i * step`` that is <= ``us`` (exact long arithmetic)."""
    return us - F.pmod(us - F.lit(origin_us), F.lit(step_us))


def floor_time(ts, step_us: int, origin_us: int = 0) -> Column:
    return F.timestamp_micros(floor_micros(micros(ts), step_us, origin_us))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    start = floor_micros(micros(ts), MICROS_PER_DAY)
    return F.date_from_unix_date((start / F.lit(MICROS_PER_DAY)).cast("int"))


def month_text(day: Column) -> Column:
    """A date's month as ``yyyy-MM``, without a date format's cost for every row."""
    year, month = (F.lpad(part.cast("string"), width, "0") for part, width in ((F.year(day), 4), (F.month(day), 2)))
    return F.concat(year, F.lit("-"), month)


def hours_between(later, earlier) -> Column:
    """Elapsed hours from ``earlier`` to ``later``, fractional."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def to_micros(value) -> int:
    """Microseconds since the epoch of a datetime (naive values are UTC), an
    ISO string, or an integer that already counts microseconds."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for a datetime or ISO string, read as UTC."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def hours_to_micros(hours) -> int:
    return int(round(float(hours) * MICROS_PER_HOUR))


def in_months(column: str, months: list[str]) -> Column:
    """Whether a timestamp falls in one of the UTC months (``yyyy-MM``), as
    plain ranges, by which Parquet skips what lies outside."""
    found = F.lit(False)
    for month in months:
        first = dt.datetime.fromisoformat(f"{month}-01")
        after = (first + dt.timedelta(days=32)).replace(day=1)
        found = found | ((F.col(column) >= ts_lit(first)) & (F.col(column) < ts_lit(after)))
    return found
