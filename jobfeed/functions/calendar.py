"""Publication-time parsing and calendar parts.

Times arrive as text such as ``2026-08-30T11:19:57+0300``.  They are read as
instants using their own offset and then expressed in an explicit zone
(default UTC), independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_published(text: Column | str) -> Column:
    """The instant of a publication-time text; null when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(PUBLISHED_FORMAT))


def _local_seconds(ts: Column, tz: str) -> Column:
    # from_utc_timestamp shifts the instant by the zone's offset at that
    # instant, so its epoch seconds are the zone's wall-clock seconds.  Both
    # steps are independent of the session time zone.
    shifted = ts if tz.upper() in ("UTC", "Z", "+00:00") else F.from_utc_timestamp(ts, tz)
    return F.unix_seconds(shifted)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def local_date(text: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of the publication instant in zone ``tz``."""
    secs = _local_seconds(parse_published(text), tz)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def iso_weekday(text: Column | str, tz: str = "UTC") -> Column:
    """ISO weekday (1 = Monday .. 7 = Sunday) of the publication time in ``tz``."""
    return (F.weekday(local_date(text, tz)) + 1).cast("int")


def calendar_parts(text: Column | str, tz: str = "UTC") -> dict[str, Column]:
    """Hour, day, month, year, aligned day_of_week and ISO weekday.

    ``day_of_week`` is the day's position in seven-day blocks counted from the
    first of the month, ``(day - 1) % 7 + 1``, which is what a ``F`` date
    pattern yields; ``iso_weekday`` is the real weekday.  Unparseable text
    gives nulls throughout.
    """
    secs = _local_seconds(parse_published(text), tz)
    date = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    day = F.dayofmonth(date)
    return {
        "hour": F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int"),
        "day": day.cast("int"),
        "month": F.month(date).cast("int"),
        "year": F.year(date).cast("int"),
        "day_of_week": (F.pmod(day - 1, F.lit(7)) + 1).cast("int"),
        "iso_weekday": (F.weekday(date) + 1).cast("int"),
    }
