"""Small landed tables for the tests, built row by row."""

from __future__ import annotations

import datetime as dt

from aquifer.sources.tables import SCHEMAS, table_path


def utc(*args) -> dt.datetime:
    return dt.datetime(*args)


def line(label, usage, read, est=False, serial="SN9"):
    return {"label": label, "usage": usage, "read": read, "is_estimated": est, "serial": serial}


def response(meter, cycle_id, requested_at, chunk_start, chunk_end, lines, account="ACC1", is_error=False,
             available=True, landed_at=None):
    return {
        "meter": meter,
        "account": account,
        "cycle_id": cycle_id,
        "requested_at": requested_at,
        "chunk_start": chunk_start,
        "chunk_end": chunk_end,
        "is_error": is_error,
        "is_data_available": available,
        "is_consumption_available": None,
        "lines": lines,
        "landed_at": landed_at or requested_at,
    }


def meter_row(meter, account="ACC1", tenant="t1", extra=None, backfill=7, chunk=7):
    return {
        "meter": meter,
        "account": account,
        "tenant": tenant,
        "extra_labels": extra,
        "backfill_days": backfill,
        "chunk_days": chunk,
        "installed_at": utc(2020, 1, 1),
    }


def tariff_row(cycle_id, fetched_at, clean, waste, water, wfix):
    return {
        "cycle_id": cycle_id,
        "fetched_at": fetched_at,
        "clean_water_rate_per_m3": clean,
        "wastewater_rate_per_m3": waste,
        "water_fixed_per_year": water,
        "wastewater_fixed_per_year": wfix,
    }


def write_tables(spark, folder, **tables) -> None:
    """Write the given rows as landed tables; tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
