"""Epoch-aligned tumbling windows and calendar buckets on timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_bounds(ts: Column, seconds: int) -> tuple[Column, Column]:
    """[start, end) of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    Uses ``F.window`` so a streaming query can close the window with a watermark.
    """
    w = F.window(ts, f"{int(seconds)} seconds")
    return w.start, w.end


def window_start_for(ts: Column, seconds: Column) -> Column:
    """Start of the epoch-aligned window when the length is a per-row column (seconds)."""
    micros = F.unix_micros(ts)
    length = seconds.cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, length))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds``, independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(seconds) * 1_000_000)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts``, independent of the session zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
