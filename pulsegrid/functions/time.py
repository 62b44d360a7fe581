"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def time_step(ts: Column, seconds: int) -> Column:
    """Largest multiple of ``seconds`` since the Unix epoch not after ``ts`` (the SQL ``STEP``)."""
    step = F.lit(int(seconds) * _MICROS)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def truncate_to_millis(ts: Column) -> Column:
    """Drop the microseconds below a whole millisecond (never rounds up)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_text(ts: Column, between: str = "T", end: str = "Z") -> Column:
    """An instant as UTC text in milliseconds, such as ``2026-03-02T00:41:45.413Z``.

    Built from the epoch, because a detour through local time would move instants
    that fall into the session time zone's clock changes.
    """
    millis = F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")
    of_day = F.pmod(millis, F.lit(86_400_000))
    day = F.date_from_unix_date(((millis - of_day) / F.lit(86_400_000)).cast("int"))

    def digits(unit: int, size: int, width: int) -> Column:
        return F.lpad((F.floor(of_day / F.lit(unit)) % size).cast("string"), width, "0")

    clock = F.concat_ws(":", digits(3_600_000, 24, 2), digits(60_000, 60, 2), digits(1000, 60, 2))
    return F.concat(day.cast("string"), F.lit(between), clock, F.lit("."), digits(1, 1000, 3), F.lit(end))


# `yyyy-MM-dd HH:mm:ss` with an optional fraction of one to six digits.
_LOCAL_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.\d{1,6})?\z"


def minute_of_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as UTC and floor it to the minute; NULL otherwise."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _LOCAL_TIME_TEXT, i).cast("int")

    ok = F.regexp_like(text, F.lit(_LOCAL_TIME_TEXT))
    second_ok = part(6) < 60
    stamp = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), F.lit(0), F.lit("UTC"))
    return F.when(ok & second_ok, stamp)


def date_of_text(text: Column) -> Column:
    """The date written in ``yyyy-MM-dd HH:mm:ss[.ffffff]``; NULL unless the whole text is a valid time."""
    return utc_date(minute_of_text(text))
