"""Index of the reference SQL (DuckDB dialect) kept beside each job's code, by job name."""

from __future__ import annotations

import importlib

# Modules holding reference SQL constants named ``<JOB>_SQL``.
SQL_MODULES = [
    "aquifer.plans.replay_sql",
    "aquifer.sources.responses_sql",
    "aquifer.sources.state_sql",
    "aquifer.operators.health_sql",
    "aquifer.operators.windows_sql",
    "aquifer.operators.analytics_sql",
    "aquifer.operators.labels_sql",
    "aquifer.operators.samples_sql",
    "aquifer.streaming.streams_sql",
]


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    out: dict[str, str] = {}
    for name in SQL_MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and getattr(mod, attr).__class__ is str and attr.isupper():
                out[attr[: -len("_SQL")].lower()] = getattr(mod, attr)
    return out
