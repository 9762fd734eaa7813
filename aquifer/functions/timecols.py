"""Local-zone and epoch arithmetic as Spark column expressions.

All expressions assume the session zone is UTC (``aquifer.session.use_utc``); the local zone
is always an explicit argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifer.config import LOCAL_ZONE

MICROS_PER_HOUR = 3_600_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The local calendar date of an instant."""
    return F.to_date(F.from_utc_timestamp(col(ts), zone))


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The local clock hour (0 to 23) of an instant."""
    return F.hour(F.from_utc_timestamp(col(ts), zone))


def local_midnight(d: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The instant of local midnight at the start of a date."""
    return F.to_utc_timestamp(col(d).cast("timestamp"), zone)


def plus_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """An instant shifted by whole elapsed hours, independent of any zone."""
    h = F.lit(hours) if isinstance(hours, int) else col(hours)
    return F.timestamp_micros(F.unix_micros(col(ts)) + h.cast("long") * MICROS_PER_HOUR)


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(col(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds with the microsecond fraction kept."""
    return F.unix_micros(col(ts)) / F.lit(1_000_000.0)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return ((diff - diff % 1_000_000) / 1_000_000).cast("long")


def cycle_hour(cycle_id: Column | str) -> Column:
    """The UTC hour a ``yyyyMMddHH`` cycle id names."""
    return F.to_timestamp(col(cycle_id).cast("string"), "yyyyMMddHH")


def hour_cycle(ts: Column | str) -> Column:
    """The ``yyyyMMddHH`` cycle id of a UTC hour."""
    return F.date_format(col(ts), "yyyyMMddHH").cast("long")


def iso_instant(s: Column | str) -> Column:
    """An ISO-8601 date-time string as an instant; no offset means UTC; other forms give null.

    The basic forms without separators (``20260622T030000Z``) count as well.
    """
    text = F.regexp_replace(col(s), r"^(\d{4})(\d{2})(\d{2})(?=T)", "$1-$2-$3")
    text = F.regexp_replace(text, r"T(\d{2})(\d{2})(\d{2})", "T$1:$2:$3")
    text = F.regexp_replace(text, r"T(\d{2})(\d{2})(?!\d)", "T$1:$2")
    text = F.regexp_replace(text, r"(T.*[+-]\d{2})(\d{2})$", "$1:$2")
    text = F.regexp_replace(text, r"T(\d{2}:\d{2})(?!:)", "T$1:00")
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
    return F.when(text.rlike(iso), text.try_cast("timestamp"))


def epoch_seconds_instant(x: Column | str) -> Column:
    """Epoch seconds (a double, fractions allowed) as an instant rounded to the microsecond.

    Seconds beyond the year 9999 or before the year 1 give null.
    """
    known = col(x).between(-62_135_596_800, 253_402_300_799)
    return F.timestamp_micros(F.round(F.when(known, col(x)) * 1_000_000).cast("long"))
