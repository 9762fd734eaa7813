"""Parsing of the free-text ``k=v,k=v`` extra labels typed by people, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label keys set from the meter's ids, and the metric-name key an extra label may not set.
METER_KEY = "meter"
ACCOUNT_KEY = "account"
NAME_KEY = "__name__"
SERIAL_KEY = "serial"

# White space at either end of an entry, tabs and non-breaking spaces included.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def stripped(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, OUTER_SPACE, "")


def trimmed_entries(extra: Column | str) -> Column:
    """Comma-separated entries, each trimmed, blanks dropped (null text is empty)."""
    text = F.col(extra) if isinstance(extra, str) else extra
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda e: stripped(e))
    return F.filter(parts, lambda e: e != "")


def label_pairs(extra: Column | str) -> Column:
    """Well-formed entries as ``struct(k, v)``: split at the first '=', both sides trimmed."""
    pairs = F.filter(trimmed_entries(extra), lambda e: F.instr(e, "=") > 0)
    return F.transform(
        pairs,
        lambda e: F.struct(
            stripped(F.substring_index(e, "=", 1)).alias("k"),
            stripped(e.substr(F.instr(e, "=") + 1, F.length(e))).alias("v"),
        ),
    )


def overlay(base: Column, key: Column, value: Column) -> Column:
    """``base`` with ``key`` set to ``value``, replacing any earlier value."""
    return F.map_zip_with(base, F.create_map(key, value), lambda k, left, right: F.coalesce(right, left))


def base_labels(meter: Column | str, account: Column | str, extra: Column | str) -> Column:
    """A meter's label map: its ids, then the extras in order (later keys win), minus ``__name__``."""
    m = F.col(meter) if isinstance(meter, str) else meter
    a = F.col(account) if isinstance(account, str) else account
    start = F.create_map(F.lit(METER_KEY), m, F.lit(ACCOUNT_KEY), a)
    merged = F.aggregate(label_pairs(extra), start, lambda acc, p: overlay(acc, p["k"], p["v"]))
    return F.map_filter(merged, lambda k, v: k != NAME_KEY)


def with_serial(labels: Column, serial: Column) -> Column:
    """Labels plus the reading serial when there is one; it replaces any ``serial`` extra."""
    return F.when(serial.isNotNull(), overlay(labels, F.lit(SERIAL_KEY), serial)).otherwise(labels)


def series_key(metric: Column | str, labels: Column | str) -> Column:
    """A comparable identity of a series: metric name and label map in key order."""
    m = F.col(metric) if isinstance(metric, str) else metric
    lab = F.col(labels) if isinstance(labels, str) else labels
    return F.concat_ws("|", m, F.to_json(F.map_from_entries(F.array_sort(F.map_entries(lab)))))
