"""Decimal-exact aggregates and change formulas."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.schemas import PRICE
from pricewell.functions.timecols import col_of

_SCALE = 10**8
_UNIT = Decimal("0.00000001")
_FITS = 9 * 10**10  # in units of 1e-8, a smaller number fits into 64 bits


def exact_mean(total, count) -> Column:
    """``total / count`` rounded half away from zero to 8 places, as decimal(20,8).

    ``total`` is an exact decimal sum with at most 8 places.  Spark's decimal
    division keeps a limited number of places and rounds, so rounding that
    result again could be off in the last digit.  Instead the quotient is
    formed on whole units of 1e-8 with an exact remainder: as 64-bit integers
    where the total fits, which is much faster, else as decimals.
    """
    total, count = col_of(total), col_of(count)
    small = (total * F.lit(_SCALE)).cast("long")
    left = small % count
    up = F.when(F.abs(left) >= count - F.abs(left), F.signum(small).cast("long")).otherwise(F.lit(0))
    mean = F.call_function("div", small, count) + up
    return F.when(F.abs(total) < F.lit(_FITS), (mean.cast("decimal(19,0)") * F.lit(_UNIT)).cast(PRICE)).otherwise(
        _wide_mean(total, count))


def _wide_mean(total: Column, count: Column) -> Column:
    units = (total * F.lit(_SCALE)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    mag = F.abs(units)
    rem = F.pmod(mag, n)
    whole = ((mag - rem) / n).cast("decimal(38,0)")
    rounded = whole + F.when(rem * 2 >= n, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    return (signed.cast("decimal(38,8)") / F.lit(_SCALE)).cast(PRICE)


def percent_change(current, past) -> Column:
    """``(current - past) / past * 100`` as double, NULL unless ``past > 0``.

    The difference is taken exactly in decimal before converting, so that
    tiny moves of large prices keep their relative precision.
    """
    current, past = col_of(current), col_of(past)
    return F.when(
        past > 0,
        (current - past).cast("double") / past.cast("double") * F.lit(100.0),
    )


def simple_return(current, previous) -> Column:
    """``current / previous - 1`` as double, NULL when ``previous`` is NULL or 0."""
    current, previous = col_of(current), col_of(previous)
    return F.when(
        previous != 0,
        (current - previous).cast("double") / previous.cast("double"),
    )


def sample_stddev(c) -> Column:
    """Sample standard deviation; 0 for a single value."""
    return F.coalesce(F.stddev_samp(col_of(c)), F.lit(0.0))
