"""Collection cycles for the whole fleet: choose new final hours, send them, save progress, log.

A cycle, or a small group of cycles in a row, works on the progress that the one before it left. It
chooses the hours that it newly finalises and prices them, sends their samples, and only then saves
the new progress and a log row per meter. A meter whose samples could not be sent keeps its old
progress, so a later cycle that still holds its hours publishes them.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer.operators.polls import published_readings, replayed_advances
from aquifer.operators.samples import (
    batch_summary,
    hourly_samples,
    meter_cycles,
    series_payloads,
    snapshot_counts,
    snapshot_samples,
    snapshot_values,
)
from aquifer.operators.tariff import effective_tariff
from aquifer.plans.ledger import Ledger
from aquifer.plans.replay import price
from aquifer.sources.sinks import sent_series

PROGRESS = ["meter", "hwm", "last_push_at", "last_total"]

# Cycles that one commit covers when a backlog is collected into tables.
CYCLES_PER_COMMIT = 48

STATE = {
    "progress": "meter string, hwm timestamp, last_push_at timestamp, last_total double",
    "samples": "meter string, cycle_id long, metric string, ts_ms long, value double, labels map<string,string>",
    "log": "meter string, run_id long, cycle_id long, started_at timestamp, ended_at timestamp, ok boolean, "
    "samples_pushed long, hours long, hwm timestamp",
}


def progress_upsert(old: DataFrame, selected: DataFrame, polls: DataFrame) -> DataFrame:
    """The progress table after a cycle: advanced meters get a whole new entry, others keep theirs.

    ``selected`` holds the newly published hours; ``polls`` one row per meter and cycle with
    ``pushed_at``. Each meter's HWM becomes its latest published hour, never lower than before.
    """
    new = advanced_meters(selected, polls).select("meter", *[F.col(c).alias(f"new_{c}") for c in PROGRESS[1:]])
    joined = old.select(*PROGRESS).join(new, "meter", "left")
    advanced = F.col("new_hwm").isNotNull()
    return joined.select(
        "meter", *[F.when(advanced, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in PROGRESS[1:]], advanced.alias("advanced")
    )


def advanced_meters(selected: DataFrame, polls: DataFrame) -> DataFrame:
    """The new progress entry of each meter that published hours."""
    moved = selected.groupBy("meter").agg(F.max(F.struct("hour_start", "cycle_id", "total")).alias("m"))
    moved = moved.select("meter", "m.cycle_id", F.col("m.hour_start").alias("hwm"), F.col("m.total").cast("double").alias("last_total"))
    pushed = polls.select("meter", "cycle_id", F.col("pushed_at").alias("last_push_at"))
    return moved.join(pushed, ["meter", "cycle_id"], "left").select(*PROGRESS)


def publish(
    fleet,
    responses: DataFrame,
    progress: DataFrame,
    write: Callable[[str, DataFrame], DataFrame],
    run_id: int,
    send: Callable[[str, list[dict]], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish what the cycles of ``responses`` newly finalise; returns the published hours and the log.

    ``write`` stores a named table and reads it back. ``selection`` holds the chosen hours and
    ``samples`` what was sent, hourly and snapshot. With ``send`` the series go to a remote store
    first and ``outcomes`` notes how that went; then ``responses`` must hold one cycle only, as the
    next one depends on it.
    """
    started = datetime.now(timezone.utc)
    advances = replayed_advances(responses, progress, fleet.zone)
    effective = write("effective", effective_tariff(fleet.landed.tariff_fetches, responses.select("cycle_id")))
    selected = write("selection", price(published_readings(responses, advances, fleet.zone), effective))
    polls = write("polls", meter_cycles(responses))
    balances = fleet.landed.account_fetches
    snapshots = snapshot_samples(polls, fleet.meters, effective, balances)
    failed = None
    if send is not None:
        payloads = series_payloads(selected, snapshots, fleet.meters)
        outcomes = write("outcomes", sent_series(payloads, fleet.meters, send))
        failed = outcomes.where(~F.col("ok")).select("meter", "cycle_id", F.col("samples").alias("sent"))
        selected, snapshots = (t.join(failed, ["meter", "cycle_id"], "left_anti") for t in (selected, snapshots))
    write("samples", hourly_samples(selected, fleet.meters).unionByName(snapshots))

    counts = snapshot_counts(snapshot_values(polls, fleet.meters, effective, balances))
    batches = batch_summary(selected).select("meter", "cycle_id", "hours", "hourly", "last_hour")
    rows = polls.join(counts, ["meter", "cycle_id"], "left").join(batches, ["meter", "cycle_id"], "left")
    if failed is not None:
        rows = rows.join(failed, ["meter", "cycle_id"], "left")
    else:
        rows = rows.withColumn("sent", F.lit(None).cast("long"))
    so_far = Window.partitionBy("meter").orderBy("cycle_id")
    log = rows.join(progress.select("meter", "hwm"), "meter", "left").select(
        "meter",
        F.lit(run_id).cast("long").alias("run_id"),
        "cycle_id",
        F.lit(started).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("ended_at"),
        F.col("sent").isNull().alias("ok"),
        F.coalesce("sent", F.coalesce("hourly", F.lit(0)) + F.coalesce("snapshot", F.lit(0))).cast("long").alias("samples_pushed"),
        F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
        F.coalesce(F.last("last_hour", ignorenulls=True).over(so_far), "hwm").alias("hwm"),
    )
    return selected, log


def written(spark: SparkSession, out_dir: str, table: str, cycle: int) -> DataFrame:
    """One cycle's rows of a table that ``run_cycle`` wrote (``selection``, ``samples``, ``progress``, ``log``)."""
    return spark.read.parquet(f"{out_dir}/{table}/cycle={cycle}")


def run_cycle(fleet, cycle: int, out_dir: str, progress: DataFrame | None = None, send=None) -> DataFrame:
    """Run one cycle from ``progress`` (by default the saved state documents); returns its log rows.

    Its tables lie under ``out_dir``, one folder per cycle. Running the cycle again replaces them,
    so a rerun after a crash leaves no duplicates. ``progress`` then holds all meters.
    """
    old = (fleet.progress if progress is None else progress).select(*PROGRESS)
    responses = fleet.responses.where(F.col("cycle_id") == cycle)

    def write(name: str, rows: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}/cycle={cycle}"
        rows.write.mode("overwrite").parquet(path)
        return fleet.spark.read.schema(rows.schema).parquet(path)

    selected, log = publish(fleet, responses, old, write, run_id=time.time_ns() // 1000, send=send)
    write("progress", progress_upsert(old, selected, meter_cycles(responses)))
    return write("log", log)


class Collector:
    """Collects every landed cycle once, in order, and remembers in a state folder how far it came."""

    def __init__(self, fleet, state_dir: str, send: Callable[[str, list[dict]], None] | None = None):
        self.fleet = fleet
        self.ledger = Ledger(fleet.spark, state_dir, STATE)
        self.send = send
        self.run_id = time.time_ns() // 1000

    def progress(self) -> DataFrame:
        """Each meter's progress: as the last commit left it, else from the saved state documents."""
        newest = self.ledger.changes("progress").groupBy("meter").agg(F.max_by(F.struct(*PROGRESS[1:]), "upto").alias("now"))
        both = self.fleet.progress.select("meter", F.struct(*PROGRESS[1:]).alias("saved")).join(newest, "meter", "full")
        return both.select("meter", F.coalesce("now", "saved").alias("p")).select("meter", *[f"p.{c}" for c in PROGRESS[1:]])

    def _next_end(self, last: int | None) -> int | None:
        """The last cycle of the next commit, none when nothing new has landed."""
        begun = self.ledger.unfinished()
        if begun is not None:
            return begun
        cycles = self.fleet.responses.select("cycle_id")
        if last is not None:
            cycles = cycles.where(F.col("cycle_id") > last)
        # With a remote store each cycle waits for the outcome of the one before.
        size = 1 if self.send else CYCLES_PER_COMMIT
        group = cycles.distinct().orderBy("cycle_id").limit(size)
        return group.agg(F.max("cycle_id")).first()[0]

    def run(self) -> DataFrame:
        """Run every cycle after the last completed one; returns the log rows of this run.

        A run that is stopped anywhere can be started again with the same state folder: it repeats
        the unfinished commit and goes on. A remote store may then receive some samples twice.
        """
        first = last = self.ledger.last()
        while (end := self._next_end(last)) is not None:
            self.ledger.begin(end)
            self._commit(last, end)
            last = end
        return self.ledger.read("log", after=first).drop("upto")

    def _commit(self, last: int | None, end: int) -> None:
        responses = self.fleet.responses.where(F.col("cycle_id") <= end)
        if last is not None:
            responses = responses.where(F.col("cycle_id") > last)

        def write(name: str, rows: DataFrame) -> DataFrame:
            return self.ledger.write(name, rows, end)

        before = self.progress()
        selected, log = publish(self.fleet, responses, before, write, self.run_id, self.send)
        changed = advanced_meters(selected, meter_cycles(responses))
        if self.ledger.whole_due():
            changed = changed.unionByName(before.join(changed, "meter", "left_anti"))
        write("progress", changed)
        write("log", log)
        self.ledger.commit(end)
