"""Timestamps and durations as native expressions.

Timestamps are zone-less (``TIMESTAMP_NTZ``) so that no session time zone can
move them.  Durations are computed in whole microseconds: exact, and safe to sum
over billions of rows as ``DECIMAL(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Parse text into a zone-less timestamp; NULL stays NULL, bad text fails.

    Without ``fmt`` the text must be a full ``yyyy-MM-dd HH:mm:ss`` and is cast,
    which is several times faster than parsing by a pattern; a date alone or a
    time with a zone fails.  With ``fmt`` it must match that pattern.  Either way a
    non-NULL value that does not parse raises an error, whatever the session's
    ANSI setting.
    """
    c = _col(col)
    full = F.when(c.rlike(TIMESTAMP_TEXT), c)
    parsed = full.try_cast("timestamp_ntz") if fmt is None else F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    failure = F.raise_error(F.concat(F.lit("timestamp does not parse: "), c)).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parsed, failure))


def interval_micros(interval: Column | str) -> Column:
    """A day-time interval in whole microseconds."""
    seconds = _col(interval).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(US_PER_SECOND)).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, negative when ``end`` is earlier.

    Zone-less times are subtracted as they stand.  ``timestamp_diff`` would read
    them in the session's time zone and lose an hour where clocks are put forward.
    """
    return interval_micros(_col(end) - _col(start))


def shift_micros(ts: Column | str, micros: Column | str) -> Column:
    """``ts`` moved by a number of microseconds."""
    return F.timestamp_add("MICROSECOND", _col(micros), _col(ts))


def duration_parts(micros: Column | str) -> tuple[Column, Column, Column]:
    """Whole hours, minutes and seconds of a duration, floored.

    Days are folded into hours.  Hours take the sign; minutes and seconds are the
    non-negative remainders, so -1:30:15 gives (-2, 29, 45).
    """
    u = _col(micros)
    rest = F.pmod(u, F.lit(US_PER_HOUR))
    within_minute = F.pmod(u, F.lit(US_PER_MINUTE))
    within_second = F.pmod(u, F.lit(US_PER_SECOND))
    # Each numerator below is an exact multiple of its divisor.
    hours = ((u - rest) / F.lit(US_PER_HOUR)).cast("bigint")
    minutes = ((rest - within_minute) / F.lit(US_PER_MINUTE)).cast("bigint")
    seconds = ((within_minute - within_second) / F.lit(US_PER_SECOND)).cast("bigint")
    return hours, minutes, seconds


def mean_micros(micros: Column | str) -> Column:
    """Aggregate: mean of microsecond values, truncated toward zero; NULL if none."""
    u = _col(micros)
    total = F.sum(u.cast("decimal(38,0)"))
    n = F.count(u)
    # Integral division is exact; a decimal quotient is rounded to six places
    # first, which lifts e.g. 2.9999999 to 3 once a group holds 10^7 values.
    return F.when(n > 0, F.call_function("div", total, n.cast("decimal(38,0)")))
