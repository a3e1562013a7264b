"""Read stamps and fixed-length time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_timestamp(as_of: dt.datetime | None = None) -> Column:
    """The time of the read: ``as_of`` when given, else the query's current timestamp."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def read_date(as_of: dt.datetime | None = None) -> Column:
    """The date of the read in the session time zone."""
    if as_of is None:
        return F.current_date()
    return F.to_date(read_timestamp(as_of))


def format_date(c: Column, pattern: str = "dd/MM/yyyy") -> Column:
    """A date or timestamp as text."""
    return F.date_format(c, pattern)


def time_bucket(ts: Column | str, duration: str = "5 seconds") -> Column:
    """struct<start, end> of the epoch-aligned interval [start, end) that holds ``ts``.

    In a projection Spark drops rows whose ``ts`` is NULL.
    """
    return F.window(F.col(ts) if isinstance(ts, str) else ts, duration)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp without time zone (bigint).

    Computed from the exact day-time interval between two zone-less
    timestamps, so the session time zone (and its daylight-saving jumps) plays
    no part, unlike casts to zone-aware timestamps.
    """
    interval = (F.col(c) if isinstance(c, str) else c) - _epoch_ntz()
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * F.lit(86_400)
        + F.extract(F.lit("HOUR"), interval) * F.lit(3_600)
        + F.extract(F.lit("MINUTE"), interval) * F.lit(60)
        + F.extract(F.lit("SECOND"), interval)
    )
    return (seconds * F.lit(1_000_000)).cast("bigint")


def micros_to_ntz(micros: Column) -> Column:
    """The timestamp without time zone that lies ``micros`` microseconds after 1970-01-01 00:00:00."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``, two timestamps without time zone."""
    return ntz_micros(end) - ntz_micros(start)
