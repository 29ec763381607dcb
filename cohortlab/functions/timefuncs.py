"""Time expressions that do not depend on the session time zone.

Source times are ``TIMESTAMP_NTZ``. Epoch offsets are measured from the NTZ
epoch with ``timestampdiff``, so bucketing and durations give the same numbers
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def ntz_literal(value: dt.datetime) -> Column:
    """An exact ``TIMESTAMP_NTZ`` literal for a naive datetime, independent of every time zone.

    ``F.lit(datetime)`` would convert through the Python process's local
    zone and compare through the session zone; spelling the value avoids both.
    """
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ', timespec='microseconds')}'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, n: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("bigint")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since the epoch, the time truncated to its second."""
    return _floor_div(epoch_micros(c), MICROS_PER_SECOND)


def time_bucket(c: Column | str, width_micros: int) -> Column:
    """Index of the ``width_micros``-wide bucket holding a timestamp."""
    return _floor_div(epoch_micros(c), width_micros)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, each time truncated to its second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def rounded_age(c: Column | str) -> Column:
    """Age rounded to a whole number, halves away from zero (``round``, not ``bround``)."""
    return F.round(_col(c), 0)


def parse_study_time(date_col: Column | str, time_col: Column | str) -> Column:
    """Combine a numeric ``yyyymmdd`` date and a fractional ``hhmmss.fff`` time.

    The time is rounded half up to whole seconds and read as six digits
    (leading zeros are lost in the source, so ``512.0`` is 00:05:12). A second
    of 60, which rounding can produce, rolls into the next minute. Any invalid
    or missing part (month 13, a negative or NaN time, minute 60) gives null.
    """
    d = _col(date_col).cast("bigint")
    t = _col(time_col).cast("double")
    valid_t = t.isNotNull() & ~F.isnan(t) & (t >= 0) & (t < 1_000_000)
    valid_d = d.isNotNull() & (d > 0) & (d < 100_000_000)
    hms = F.when(valid_t, F.floor(t + F.lit(0.5))).cast("bigint")
    year = _floor_div(d, 10_000).cast("int")
    month = F.pmod(_floor_div(d, 100), F.lit(100)).cast("int")
    day = F.pmod(d, F.lit(100)).cast("int")
    hour = _floor_div(hms, 10_000).cast("int")
    minute = F.pmod(_floor_div(hms, 100), F.lit(100)).cast("int")
    second = F.pmod(hms, F.lit(100)).cast("int")
    return F.when(
        valid_d & valid_t,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
