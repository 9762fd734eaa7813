"""Human-readable status text as column expressions: litres, money, times and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plural(n: Column, unit: str) -> Column:
    return F.concat(n.cast("string"), F.lit(" " + unit), F.when(n != 1, F.lit("s")).otherwise(F.lit("")))


def human_duration(seconds: Column) -> Column:
    """Whole seconds as text: seconds under a minute, minutes under an hour, hours and minutes
    under 48 hours, else days and hours; units floor, a zero second unit is left out."""
    s = seconds.cast("long")
    minutes = F.floor(s / 60).cast("long")
    hours = F.floor(minutes / 60).cast("long")
    rem_min = minutes - hours * 60
    days = F.floor(hours / 24).cast("long")
    rem_hours = hours - days * 24
    hours_text = F.when(rem_min > 0, F.concat_ws(" ", _plural(hours, "hour"), _plural(rem_min, "minute"))).otherwise(
        _plural(hours, "hour")
    )
    days_text = F.when(rem_hours > 0, F.concat_ws(" ", _plural(days, "day"), _plural(rem_hours, "hour"))).otherwise(
        _plural(days, "day")
    )
    return (
        F.when(s < 60, _plural(s, "second"))
        .when(minutes < 60, _plural(minutes, "minute"))
        .when(hours < 48, hours_text)
        .otherwise(days_text)
    )


def utc_stamp(ts: Column) -> Column:
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))


def past_time(ts: Column, now: Column) -> Column:
    """``never`` when unset, else the UTC stamp and how long ago (never below zero)."""
    age = F.greatest(F.floor((F.unix_micros(now) - F.unix_micros(ts)) / 1_000_000), F.lit(0))
    return F.when(ts.isNull() | (F.unix_micros(ts) <= 0), F.lit("never")).otherwise(
        F.concat(utc_stamp(ts), F.lit(" ("), human_duration(age), F.lit(" ago)"))
    )


def future_time(ts: Column, now: Column) -> Column:
    """``unknown`` when unset, else the UTC stamp with ``(now)`` when due or ``(in ...)``."""
    remaining = F.floor((F.unix_micros(ts) - F.unix_micros(now)) / 1_000_000)
    return F.when(ts.isNull() | (F.unix_micros(ts) <= 0), F.lit("unknown")).otherwise(
        F.concat(
            utc_stamp(ts),
            F.when(remaining <= 0, F.lit(" (now)")).otherwise(F.concat(F.lit(" (in "), human_duration(remaining), F.lit(")"))),
        )
    )


def litres_text(litres: Column) -> Column:
    """``unknown`` at or below zero, else like ``1,046 L (1.046 m³)``."""
    return F.when(litres.isNull() | (litres <= 0), F.lit("unknown")).otherwise(
        F.concat(F.format_number(litres, 0), F.lit(" L ("), F.format_number(litres / 1000, 3), F.lit(" m³)"))
    )


def gbp_text(value: Column, suffix: str = "") -> Column:
    """``unknown`` at or below zero, else ``GBP`` with four places and a unit suffix."""
    return F.when(value.isNull() | (value <= 0), F.lit("unknown")).otherwise(
        F.concat(F.lit("GBP "), F.format_number(value.cast("double"), 4), F.lit(suffix))
    )


def balance_text(value: Column) -> Column:
    """``unknown`` only when unset; zero and negative balances print."""
    return F.when(value.isNull(), F.lit("unknown")).otherwise(F.concat(F.lit("GBP "), F.format_number(value, 4)))
