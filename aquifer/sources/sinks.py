"""Delivery of series payloads to a time-series store, per tenant.

The default sink is a Parquet table partitioned by cycle. ``sent_series`` pushes to a remote store
through a caller-supplied ``send(tenant, series)`` and tells for each meter whether that worked.
Rows are hash-partitioned by meter, so one tenant's load spreads over many tasks, and each task
sends bounded batches, snapshots before hourly series, each series already time-ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifer import config as C

SNAPSHOT_METRICS = [
    C.TARIFF_CLEAN_RATE_METRIC,
    C.TARIFF_WASTE_RATE_METRIC,
    C.TARIFF_WATER_STANDING_METRIC,
    C.TARIFF_WASTE_STANDING_METRIC,
    C.BALANCE_METRIC,
]


def delivery_order(payloads: DataFrame, meters: DataFrame, prefix: str = C.METRIC_PREFIX) -> DataFrame:
    """Non-empty payloads with their tenant and a ``snapshot`` flag, ready to send."""
    names = [prefix + m for m in SNAPSHOT_METRICS]
    return (
        payloads.where(F.col("n") > 0)
        .join(meters.select("meter", "tenant"), "meter", "left")
        .withColumn("snapshot", F.col("metric").isin(names))
    )


def write_series(payloads: DataFrame, meters: DataFrame, path: str) -> None:
    """The default sink: series as a Parquet table by cycle; a rerun overwrites its cycles.

    Rows are rebalanced on the cycle: adaptive execution keeps a cycle in one task, so it
    becomes one file, while small cycles share a task and a cycle too large for one task
    (a big fleet) is split into advisory-sized pieces. Within a file rows are ordered by
    tenant, snapshots first.
    """
    rows = delivery_order(payloads, meters)
    (
        rows.hint("rebalance", "cycle_id")
        .sortWithinPartitions("cycle_id", "tenant", "meter", F.col("snapshot").desc(), "metric")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cycle_id")
        .parquet(path)
    )


# What a series looks like to ``send``; ``snapshot`` marks the gauges of the poll itself.
SENT = ["cycle_id", "metric", "snapshot", "labels", "timestamps", "values"]
OUTCOMES = "meter string, cycle_id long, ok boolean, samples long, error string"


def _push(send: Callable[[str, list[dict]], None], tenant: str, units: list[tuple[tuple, list[dict]]]) -> list[tuple]:
    """Send the series of several meters in one call; if it fails, meter by meter to find the culprit.

    A meter's snapshots then go out before its hourly series, so what arrived of them counts.
    """
    try:
        send(tenant, [series for _, found in units for series in found])
        return [(*key, True, sum(len(s["values"]) for s in found), None) for key, found in units]
    except Exception:
        outcomes = []
        for key, found in units:
            sent, error = 0, None
            for snapshot in (True, False):
                part = [s for s in found if s["snapshot"] == snapshot]
                try:
                    if part:
                        send(tenant, part)
                        sent += sum(len(s["values"]) for s in part)
                except Exception as problem:
                    error = f"{type(problem).__name__}: {problem}"
                    break
            outcomes.append((*key, error is None, sent, error))
        return outcomes


def sent_series(
    payloads: DataFrame,
    meters: DataFrame,
    send: Callable[[str, list[dict]], None],
    batch_size: int = 500,
    partitions: int | None = None,
) -> DataFrame:
    """Send every non-empty series with ``send(tenant, series)``; one outcome per meter and cycle.

    The series go out when the result is evaluated, so write it once and read that table. ``send``
    runs on the executors, must be picklable, and raises when the store does not accept a call. A
    call holds the whole series of some meters, about ``batch_size``, each meter's snapshots first.
    One meter's failure leaves the others alone. A repeated task sends again: at least once.
    """
    rows = delivery_order(payloads, meters)
    parts = rows.repartition(partitions, "meter") if partitions else rows.repartition("meter")
    ordered = parts.sortWithinPartitions("tenant", "cycle_id", "meter", F.col("snapshot").desc(), "metric")
    schema = to_arrow_schema(StructType.fromDDL(OUTCOMES))

    def push(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def calls() -> Iterator[list[tuple]]:
            series = (row for batch in batches for row in batch.to_pylist())
            tenant, units, size = None, [], 0
            for (owner, cycle, meter), found in groupby(series, key=lambda r: (r["tenant"], r["cycle_id"], r["meter"])):
                found = [{**{k: r[k] for k in SENT}, "labels": dict(r["labels"] or {})} for r in found]
                if units and (owner != tenant or size + len(found) > batch_size):
                    yield _push(send, tenant, units)
                    units, size = [], 0
                tenant, size = owner, size + len(found)
                units.append(((meter, cycle), found))
            if units:
                yield _push(send, tenant, units)

        for outcomes in calls():
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, o)) for o in outcomes], schema=schema)

    return ordered.select("tenant", "meter", *SENT).mapInArrow(push, OUTCOMES)
