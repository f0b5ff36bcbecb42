"""Time expressions over zone-free (``timestamp_ntz``) columns."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: datetime) -> Column:
    """A zone-free timestamp literal, independent of session and Python zones."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


_EPOCH = datetime(1970, 1, 1)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp.

    Independent of the session time zone, so there is no daylight-saving
    shift; used as the numeric order key of range windows and time buckets.
    """
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), _col(c))


# Room for every long tie-breaker shifted to be positive, plus 0 for a null.
_TIE_SHIFT = Decimal(2**63 + 1)
_TIE_ROOM = Decimal(2**65)


def order_key(ts: Column | str, tie: Column | str) -> Column:
    """One ``decimal(38,0)`` that orders like ``struct(ts, tie)`` for a
    timestamp and a long tie-breaker; a null tie sorts first, as in a struct,
    and a null time gives a null key.

    ``min_by`` / ``max_by`` ordered by a struct can only run as sort-based
    aggregation; ordered by this number they run as hash aggregation.
    Microseconds of any year 1-9999 times 2**65 stay below 10**38.
    """
    shifted = F.coalesce(_col(tie).cast("decimal(38,0)") + F.lit(_TIE_SHIFT), F.lit(Decimal(0)))
    return epoch_micros(ts).cast("decimal(38,0)") * F.lit(_TIE_ROOM) + shifted


def micros(delta: timedelta) -> int:
    return delta // timedelta(microseconds=1)


def interval(delta: timedelta) -> Column:
    """A day-time interval literal equal to a non-negative ``delta``."""
    days, rem = divmod(micros(delta), 86_400_000_000)
    return F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(rem / 1_000_000))


def shift_time(c: Column | str, delta: timedelta) -> Column:
    """``c + delta``; pass a negative delta to go back in time."""
    if delta < timedelta(0):
        return _col(c) - interval(-delta)
    return _col(c) + interval(delta)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional hours from ``start`` to ``end`` (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(float(MICROS_PER_HOUR))


def time_bucket(c: Column | str, width: timedelta) -> Column:
    """Index of the ``width``-long bucket that holds a timestamp."""
    return F.floor(epoch_micros(c) / F.lit(float(micros(width))))


def parse_mdy(c: Column | str) -> Column:
    """Parse month/day/year text such as ``10/1/2016`` to a date."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit("M/d/yyyy")))
