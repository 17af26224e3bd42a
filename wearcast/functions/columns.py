"""Scalar column helpers.

Times are zone-free ``timestamp_ntz`` values. Arithmetic on them goes through
``timestamp_diff`` / ``timestamp_add`` against a fixed epoch, which never consults
the session time zone, so a session in a zone with daylight saving still sees every
hour exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", epoch(), _col(ts))


def hour_index(ts: str | Column) -> Column:
    """Whole hours since the epoch; 09:59:59 falls in hour 09:00."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR))


def hours_to_time(hours: Column) -> Column:
    """Inverse of :func:`hour_index` for whole hours."""
    return F.timestamp_add("HOUR", hours, epoch())


def floor_to_hour(ts: str | Column) -> Column:
    return hours_to_time(hour_index(ts))


def bucket_end_index(hour_idx: Column, bucket_hours: int) -> Column:
    """Hour index of the end of the bucket holding ``hour_idx``.

    Buckets are [T - width, T) and counted from midnight; for widths that divide a
    day, counting from the epoch gives the same edges.
    """
    return (F.floor(hour_idx / F.lit(bucket_hours)) + 1) * F.lit(bucket_hours)


def bucket_end(ts: str | Column, bucket_hours: int) -> Column:
    """Label (end time) of the bucket a timestamp falls in."""
    return hours_to_time(bucket_end_index(hour_index(ts), bucket_hours))


def is_on_grid(ts: str | Column, every_hours: int) -> Column:
    """True when the time is a whole multiple of ``every_hours`` from midnight."""
    return (epoch_micros(ts) % F.lit(every_hours * MICROS_PER_HOUR)) == 0


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(float(MICROS_PER_DAY))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so averages and counts skip it."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, with 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def parse_time(c: str | Column, time_format: str | None = None) -> Column:
    """Text to timestamp_ntz: in ``time_format``, else 'yyyy-MM-dd HH:mm:ss' or the ISO 'T' form.

    Text that is not a valid timestamp gives NULL instead of failing the job, and so does
    text that doesn't fit a given format in full; no other format is tried for it.
    """
    if time_format is None:
        return _col(c).try_cast("timestamp_ntz")
    # The JSON reader is Spark's one parser that takes a format, never fails and knows no time zone.
    options = {"timestampNTZFormat": time_format}
    return F.from_json(F.to_json(F.struct(_col(c).alias("t"))), "t timestamp_ntz", options)["t"]


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a datetime or text.

    Python datetimes are passed as text, so neither the Python process's zone nor
    the session's shifts the value.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
