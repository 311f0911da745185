"""Epoch-millisecond and timestamp conversions, pinned to UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond magnitude that still converts to a timestamp
# without overflowing microseconds; beyond it the value becomes NULL.
MAX_EPOCH_MS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds -> zoneless UTC timestamp; NULL when out of range."""
    m = _col(ms)
    # timestamp_millis gives a session-zone timestamp; converting it to the
    # UTC wall clock keeps the result independent of the session time zone.
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.timestamp_millis(m))
    return F.when(m.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), utc.cast("timestamp_ntz"))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value; NULL when out of range."""
    return F.to_date(epoch_ms_to_ts(ms))


def ts_to_epoch_ms(ts: Column | str) -> Column:
    """Zoneless UTC timestamp -> epoch milliseconds, truncating microseconds."""
    t = _col(ts).cast("timestamp_ntz")
    instant = F.convert_timezone(F.lit("UTC"), F.current_timezone(), t).cast("timestamp")
    us = F.unix_micros(instant).cast("decimal(20,0)")
    return F.floor(us / F.lit(1000)).cast("long")
