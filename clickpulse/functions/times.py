"""Event-time helpers on epoch milliseconds.

Event times travel as BIGINT epoch milliseconds (seconds in CSV history).
Calendar fields are derived with integer arithmetic on the UTC day number, so
they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_millis(c: Column | str) -> Column:
    """Epoch seconds to epoch milliseconds; fails on BIGINT overflow."""
    return _col(c) * F.lit(MS_PER_SECOND)


def millis_to_seconds(c: Column | str) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounding toward minus infinity."""
    return F.floor(_col(c) / F.lit(MS_PER_SECOND)).cast("long")


def event_time(c: Column | str = "timestamp") -> Column:
    """Epoch milliseconds as a TIMESTAMP instant."""
    return F.timestamp_millis(_col(c))


def utc_date(c: Column | str = "timestamp") -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MS_PER_DAY)).cast("int"))


# The calendar repeats after 400 years.
DAYS_IN_CYCLE = 146_097


def floor_div(c: Column, size: int) -> Column:
    """Whole-number quotient rounded toward minus infinity, exact for every BIGINT."""
    n = F.lit(size).cast("long")
    return F.call_function("div", c, n) - F.when(c % n < 0, 1).otherwise(0)


def day_start(c: Column | str = "timestamp") -> Column:
    """The start of an instant's UTC day in epoch ms."""
    return floor_div(_col(c), MS_PER_DAY) * MS_PER_DAY


def _date_in_cycle(days: Column) -> Column:
    return F.date_from_unix_date(F.pmod(days, F.lit(DAYS_IN_CYCLE)).cast("int"))


def year_of(c: Column | str = "timestamp") -> Column:
    """The UTC year of an epoch-millisecond instant, as INT, for every BIGINT."""
    days = floor_div(_col(c), MS_PER_DAY)
    return (F.year(_date_in_cycle(days)) + 400 * floor_div(days, DAYS_IN_CYCLE)).cast("int")


def month_of(c: Column | str = "timestamp") -> Column:
    """The UTC month (1 to 12) of an epoch-millisecond instant, as INT, for every BIGINT."""
    return F.month(_date_in_cycle(floor_div(_col(c), MS_PER_DAY)))


def bucket_floor(c: Column | str, size_ms: int) -> Column:
    """Index of the epoch-aligned bucket of ``size_ms`` holding the instant."""
    return F.floor(_col(c) / F.lit(size_ms)).cast("long")


def format_report_time(c: Column | str) -> Column:
    """Render epoch ms as ``yyyy-MM-dd HH:mm:ss.f`` in UTC.

    The fraction is the millisecond part without trailing zeros, and ``0`` when
    there is none, the way a SQL timestamp prints in Java.
    """
    ms = _col(c)
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    frac = F.pmod(ms, F.lit(MS_PER_SECOND))
    frac_text = F.when(frac == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", "")
    )
    return F.format_string(
        "%s %02d:%02d:%02d.%s",
        utc_date(ms).cast("string"),
        (of_day / F.lit(MS_PER_HOUR)).cast("int"),
        F.pmod(of_day / F.lit(MS_PER_MINUTE), F.lit(60)).cast("int"),
        F.pmod(of_day / F.lit(MS_PER_SECOND), F.lit(60)).cast("int"),
        frac_text,
    )
