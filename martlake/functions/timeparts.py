"""Time column expressions that do not depend on the session time zone.

All business dates and hours are UTC.  Computing them from epoch integers keeps
results identical whatever ``spark.sql.session.timeZone`` a cluster runs with,
and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
FIRST_MILLIS = -62_135_596_800_000  # 0001-01-01 00:00:00.000
LAST_MILLIS = 253_402_300_799_999  # 9999-12-31 23:59:59.999


def int_div(value: Column, divisor: Column | int) -> Column:
    """SQL ``div``: integral division truncating toward zero, as BIGINT."""
    if not isinstance(divisor, Column):
        divisor = F.lit(divisor)
    return F.call_function("div", value, divisor)


def floor_div(value: Column, divisor: int) -> Column:
    """Integral division by a positive constant, rounding toward negative infinity."""
    return int_div(value - F.pmod(value, F.lit(divisor)), divisor)


def two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Two-digit UTC hour ('00'-'23') of a TIMESTAMP column."""
    return two_digits(int_div(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR))


def on_calendar(ms: Column) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999."""
    return ms.between(FIRST_MILLIS, LAST_MILLIS)


def millis_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, NULL outside the calendar."""
    return F.date_from_unix_date(floor_div(F.when(on_calendar(ms), ms), MILLIS_PER_DAY).cast("int"))


def millis_hour(ms: Column) -> Column:
    """Two-digit UTC hour of epoch milliseconds."""
    return two_digits(int_div(F.pmod(ms, F.lit(MILLIS_PER_DAY)), MILLIS_PER_HOUR))


def date_start(d: Column) -> Column:
    """The instant a UTC date begins, as TIMESTAMP."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` that holds ``ts``."""
    size = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(floor_div(F.unix_micros(ts), size) * F.lit(size) + F.lit(size))


def text_to_utc_timestamp(text: Column) -> Column:
    """Parse timestamp or date text written in UTC ('yyyy-MM-dd HH:mm:ss'); text naming a zone keeps it."""
    trimmed = F.trim(text)
    return F.coalesce(F.concat(trimmed, F.lit("Z")).try_cast("timestamp"),
                      F.concat(trimmed, F.lit(" 00:00:00Z")).try_cast("timestamp"),
                      trimmed.try_cast("timestamp"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return int_div(F.unix_micros(later) - F.unix_micros(earlier), MICROS_PER_SECOND)


def previous_day(d: Column) -> Column:
    """One calendar day earlier."""
    return F.date_sub(d, 1)


def dataset_name(prefix: str, d: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Name of a per-day dataset, e.g. ``prefix`` followed by the date as 'yyyy-MM-dd' or 'yyyyMMdd'."""
    return F.concat(F.lit(prefix), F.date_format(d, pattern))
