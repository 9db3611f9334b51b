"""Numeric and timestamp column helpers, all independent of the session time zone."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    nanvl,
    pmod,
    shiftrightunsigned,
    timestamp_micros,
    transform,
    unix_micros,
    xxhash64,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null, since pandas-based loaders store missing numbers as NaN."""
    return nanvl(value, lit(None).cast("double"))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, interval: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `interval`, aligned to the Unix epoch in UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_microseconds(interval))))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in (0, 1], deterministic across runs and task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / float(2**53)
