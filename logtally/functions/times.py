"""Time-of-day parsing, buckets and labels, and dates taken from source paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first space-delimited token must hold ASCII digits at positions 0-1, 3-4 and 6-7;
# the characters at 2 and 5 are not checked but must belong to the token (not a space).
TIME_HEAD = "^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}"

# A well-formed time of day: HH 00-23, MM and SS 00-59, three millisecond digits.
STRICT_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}"

# The timestamp pattern the simulator's settings ship with, faults included: its hour part
# accepts only 00-03, 10-13 and 20-23, and its dot matches any character.
SHIPPED_TIME = "(?s)^[0-2][0-3]:[0-5][0-9]:[0-5][0-9].[0-9][0-9][0-9]"


def second_of_day(line: Column) -> Column:
    """HH*3600 + MM*60 + SS read from fixed positions of the line, or null when unreadable.

    Separators and ranges are not checked (``99:99:99`` reads as 362439) and milliseconds
    are dropped.
    """
    hh = F.substring(line, 1, 2).cast("bigint")
    mm = F.substring(line, 4, 2).cast("bigint")
    ss = F.substring(line, 7, 2).cast("bigint")
    return F.when(F.substring(line, 1, 8).rlike(TIME_HEAD), hh * 3600 + mm * 60 + ss)


def bucket_of(seconds: Column, interval: int) -> Column:
    """Fixed-width time-of-day bucket counted from midnight."""
    return F.floor(seconds / F.lit(interval)).cast("bigint")


def label_of(seconds: Column) -> Column:
    """Unpadded ``H:M:S`` of a second count; hours may exceed 23 (09:05:03 gives ``9:5:3``)."""
    s = seconds.cast("decimal(31,0)")  # exact for any 64-bit bucket at any width
    rest = F.pmod(s, F.lit(3600)).cast("int")
    hours = ((s - rest) / F.lit(3600)).cast("decimal(31,0)")
    exact = F.concat_ws(":", hours.cast("string"), F.floor(rest / 60).cast("string"), F.pmod(rest, F.lit(60)).cast("string"))
    few = seconds.cast("int")  # a clock's seconds need no decimals, which cost many times as much
    quick = F.concat_ws(":", F.floor(few / 3600).cast("string"), F.floor(few % 3600 / 60).cast("string"), (few % 60).cast("string"))
    return F.when(seconds.between(0, 1_000_000_000), quick).otherwise(exact)


def date_from_source(source: Column) -> Column:
    """The calendar date named by the third ``/``-separated part of a source path."""
    return F.try_to_date(F.try_element_at(F.split(source, "/"), F.lit(3)), "yyyy-MM-dd")


def time_of_day_ms(ts: Column) -> Column:
    """``HH:mm:ss.SSS`` of a timestamp without time zone, milliseconds truncated.

    Built from the calendar fields: ``date_format`` would pass the value through the session
    time zone and print wall-clock times that do not exist there as shifted ones.
    """
    millis = F.floor(F.extract(F.lit("SECOND"), ts) * 1000).cast("bigint")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(two(F.hour(ts)), F.lit(":"), two(F.minute(ts)), F.lit(":"), two(F.floor(millis / 1000)),
                    F.lit("."), F.lpad(F.pmod(millis, F.lit(1000)).cast("string"), 3, "0"))


# Timestamps here are without time zone. Spark's timestamp_diff, timestamp_add, date_trunc
# and interval sequences route such values through the session time zone, which shifts or
# rejects wall-clock times around daylight-saving changes; the helpers below work on the
# calendar fields only, so their results never depend on the session time zone.

_DAY_US = 86_400_000_000


def micros_of(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    seconds = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * F.lit(_DAY_US) + clock + seconds


def ts_of_micros(micros: Column) -> Column:
    """The timestamp without time zone ``micros`` microseconds after 1970-01-01 00:00."""
    us = micros.cast("bigint")
    day = F.floor(us / F.lit(_DAY_US))
    rest = us - day * F.lit(_DAY_US)
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    secs = (F.pmod(rest, F.lit(60_000_000)).cast("decimal(20,0)") / 1_000_000).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                F.floor(rest / F.lit(3_600_000_000)).cast("int"),
                                F.pmod(F.floor(rest / F.lit(60_000_000)), F.lit(60)).cast("int"), secs)


def micros_between(a: Column, b: Column) -> Column:
    """Microseconds from ``a`` to ``b`` (negative when ``b`` is earlier)."""
    return micros_of(b) - micros_of(a)


def plus_micros(ts: Column, micros: Column | int) -> Column:
    """``ts`` moved by ``micros`` microseconds on the wall clock."""
    step = micros if isinstance(micros, Column) else F.lit(micros)
    return ts_of_micros(micros_of(ts) + step)


def truncate_ts(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` (60 for minutes, 3600 for hours)."""
    step = seconds * 1_000_000
    return ts_of_micros(F.floor(micros_of(ts) / F.lit(step)) * F.lit(step))


def ts_range(lo: Column, hi: Column, seconds: int) -> Column:
    """Array of timestamps from ``lo`` to ``hi`` in steps of ``seconds``."""
    step = seconds * 1_000_000
    return F.transform(F.sequence(micros_of(lo), micros_of(hi), F.lit(step).cast("bigint")), ts_of_micros)


def start_of_day(day: Column) -> Column:
    """Midnight of a date, as a timestamp without time zone."""
    return day.cast("timestamp_ntz")
