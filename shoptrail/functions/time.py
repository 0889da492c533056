"""Epoch-second arithmetic in UTC.

Everything is integer arithmetic on epoch seconds, so results never depend on the
session time zone or daylight saving, and nothing throws under ANSI mode: callers
range-check with ``in_calendar_range`` before turning seconds into dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC as epoch seconds: the
# instants that have a four-digit 'yyyy-MM-dd' date.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_calendar_range(ts: Column | str) -> Column:
    """True when the epoch second lies in years 0001-9999 UTC; false for NULL."""
    ts = _col(ts)
    return F.coalesce(ts.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.lit(False))


def _guarded(ts: Column, value: Column) -> Column:
    return F.when(in_calendar_range(ts), value)


def _epoch_day(ts: Column) -> Column:
    """Whole days since 1970-01-01, flooring negative seconds (-1 is day -1)."""
    return ((ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def epoch_day_text(ts: Column | str) -> Column:
    """UTC date 'yyyy-MM-dd' of an epoch second; NULL outside years 0001-9999."""
    ts = _col(ts)
    return _guarded(ts, F.date_from_unix_date(_epoch_day(ts)).cast("string"))


def epoch_hour_start(ts: Column | str) -> Column:
    """Start of the absolute UTC hour: ``ts - (ts mod 3600)`` with a non-negative remainder.

    NULL outside years 0001-9999, where the subtraction could overflow.
    """
    ts = _col(ts)
    return _guarded(ts, ts - F.pmod(ts, F.lit(SECONDS_PER_HOUR)))


def epoch_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day 0-23 as INT: ``(ts mod 86400) div 3600``, remainder non-negative."""
    ts = _col(ts)
    return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def epoch_hour_label(ts: Column | str) -> Column:
    """UTC 'yyyy-MM-dd HH:00' of an epoch second; NULL outside years 0001-9999."""
    ts = _col(ts)
    return _guarded(ts, F.concat(epoch_day_text(ts), F.lit(" "), _two_digits(epoch_hour_of_day(ts)), F.lit(":00")))


def epoch_second_label(ts: Column | str) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss' of an epoch second; NULL outside years 0001-9999."""
    ts = _col(ts)
    sod = F.pmod(ts, F.lit(SECONDS_PER_DAY))
    minute = F.floor(F.pmod(sod, F.lit(SECONDS_PER_HOUR)) / F.lit(60))
    second = F.pmod(sod, F.lit(60))
    return _guarded(
        ts,
        F.concat(
            epoch_day_text(ts), F.lit(" "),
            _two_digits(epoch_hour_of_day(ts)), F.lit(":"),
            _two_digits(minute), F.lit(":"), _two_digits(second),
        ),
    )


def to_utc_timestamp_seconds(ts: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant (session-zone independent); NULL when out of range."""
    ts = _col(ts)
    return _guarded(ts, F.timestamp_seconds(ts))


def utc_text_epoch(text: str) -> int:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' text read as UTC (a job parameter, not a column)."""
    moment = _dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_dt.timezone.utc)
    return int(moment.timestamp())
