"""Collector health maintained continuously from a stream of cycle-log rows.

Repeated rows are dropped by a stateful de-duplication on ``(meter, cycle_id)``; a streaming
aggregation keeps per-meter-and-run figures in the state store and emits the runs a batch
changed. The health table is each meter's latest run over the latest emitted figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer import config as C
from aquifer.operators.health import latest_run_health, run_aggregates
from aquifer.streaming.common import landed_stream, read_batches, run_to_end, write_batch

RUN_SCHEMA = (
    "meter string, run_id long, last_attempt timestamp, last_ok boolean, last_success timestamp, "
    "samples long, failures long, in_progress boolean, last_end timestamp"
)


def cycle_health_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval_s: int = C.POLL_INTERVAL_S,
) -> DataFrame:
    """Process every cycle-log file available under ``source``; returns the current health table."""
    rows = landed_stream(spark, source, "cycle_log", files_per_batch).dropDuplicates(["meter", "cycle_id"])
    scan = rows.select(
        "meter", "cycle_id", "run_id", "started_at", "ended_at", "ok", "samples_pushed"
    )
    runs = run_aggregates(scan)
    writer = (
        runs.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{out_dir}/runs", batch_id))
        .option("checkpointLocation", checkpoint)
    )
    run_to_end(writer)
    return current_health(spark, out_dir, interval_s)


def current_health(spark: SparkSession, out_dir: str, interval_s: int = C.POLL_INTERVAL_S) -> DataFrame:
    """Each meter's health from the latest figures of every run written so far."""
    written = read_batches(spark, f"{out_dir}/runs", RUN_SCHEMA)
    newest = F.row_number().over(Window.partitionBy("meter", "run_id").orderBy(F.col("batch").desc()))
    runs = written.withColumn("rn", newest).where(F.col("rn") == 1).drop("rn", "batch")
    return latest_run_health(runs, interval_s)
