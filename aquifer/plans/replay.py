"""Replay every landed poll in cycle order for each meter, resumably.

The sequential part of the collector, a per-meter HWM carried from cycle to cycle, is folded
over each meter's polls as arrays (``aquifer.operators.polls``). The per-cycle progress it
produces is written as a table, batch by batch, with a commit row after each batch, so a
stopped replay resumes after its last committed cycle and never re-emits an hour.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.config import LOCAL_ZONE
from aquifer.operators.polls import published_readings, replayed_advances
from aquifer.operators.tariff import complete_fetches, volumetric_cost, volumetric_rate
from aquifer.session import exists

PROGRESS_LOG = "progress_log"
COMMITS = "commits"
ADVANCES = "meter string, cycle_id long, hwm_before timestamp, hwm_after timestamp"


class ResumableReplay:
    """Per-cycle progress of a replay, persisted under ``work_dir``.

    ``progress_log`` holds one row per meter and advancing cycle (HWM before and after),
    partitioned by ``batch``, the last cycle of the batch that wrote it. ``commits`` gets one
    row per finished batch. Only committed batches are ever read back.
    """

    def __init__(self, spark: SparkSession, work_dir: str, zone: str = LOCAL_ZONE):
        self.spark = spark
        self.zone = zone
        self.work_dir = work_dir.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.work_dir}/{PROGRESS_LOG}"

    @property
    def commits_path(self) -> str:
        return f"{self.work_dir}/{COMMITS}"

    def last_committed(self) -> int | None:
        if not exists(self.spark, self.commits_path):
            return None
        return self.spark.read.parquet(self.commits_path).agg(F.max("batch")).first()[0]

    def advances(self) -> DataFrame:
        """All committed per-cycle progress rows."""
        done = self.last_committed()
        if done is None:
            return self.spark.createDataFrame([], ADVANCES)
        # Batches in which no meter advanced have left no file to take the columns from.
        log = self.spark.read.schema(f"{ADVANCES}, batch long").parquet(self.log_path)
        return log.where(F.col("batch") <= done).drop("batch")

    def resume_state(self, start: DataFrame) -> DataFrame:
        """Each meter's HWM after the last committed cycle, else its starting HWM."""
        reached = self.advances().groupBy("meter").agg(F.max("hwm_after").alias("reached"))
        return start.select("meter", "hwm").join(reached, "meter", "full").select(
            "meter", F.coalesce("reached", "hwm").alias("hwm")
        )

    def run(self, responses: DataFrame, start: DataFrame, batches: list[tuple[int, int]] | None = None) -> DataFrame:
        """Fold the polls of ``responses`` cycle by cycle from ``start``; returns all committed progress rows.

        ``batches`` lists inclusive ``(first_cycle, last_cycle)`` ranges in order; by default
        one batch covers everything after the last commit. Each batch is written with
        overwrite before its commit row, so a crash inside a batch repeats only that batch.
        """
        done = self.last_committed()
        if batches is None:
            batches = [(None, None)]
        for first, last in batches:
            if done is not None and last is not None and last <= done:
                continue
            todo = responses
            if done is not None:
                todo = todo.where(F.col("cycle_id") > done)
            if first is not None:
                todo = todo.where(F.col("cycle_id") >= first)
            if last is not None:
                todo = todo.where(F.col("cycle_id") <= last)
            state = self.resume_state(start)
            advances = replayed_advances(todo, state, self.zone)
            batch_id = last if last is not None else todo.agg(F.max("cycle_id")).first()[0]
            if batch_id is None or (done is not None and batch_id <= done):
                continue
            (
                advances.withColumn("batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(self.log_path)
            )
            self.spark.createDataFrame([(int(batch_id), str(uuid.uuid4()))], "batch long, token string").write.mode(
                "append"
            ).parquet(self.commits_path)
            done = batch_id
        return self.advances()


def price(hours: DataFrame, effective: DataFrame) -> DataFrame:
    """Attach the cost of each hour at the tariff in effect for its publishing cycle.

    The tariff table has one row per poll cycle, bounded by time rather than by the fleet.
    """
    rates = effective.where(F.col("source") != "none").select("cycle_id", volumetric_rate().alias("rate_per_m3"))
    priced = hours.join(rates, "cycle_id", "left")
    return priced.withColumn("cost", volumetric_cost("usage", "rate_per_m3")).drop("rate_per_m3")


def replay_final_hours(
    responses: DataFrame, advances: DataFrame, effective: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Every hour the collector publishes, once, with the cycle that published it and its cost."""
    return price(published_readings(responses, advances, zone), effective)


def with_later_costs(published: DataFrame, tariff_fetches: DataFrame) -> DataFrame:
    """Published hours with the cost only of those that went out before any tariff was known.

    They all take the first complete tariff, ``tariff_cycle_id``; for other hours both are null.
    """
    fetched = complete_fetches(tariff_fetches).select("cycle_id", volumetric_rate())
    cycle, rate = fetched.orderBy("cycle_id").first() or (None, None)
    late = F.col("usage").isNotNull() & (F.col("cycle_id") < F.lit(cycle).cast("long"))
    cost = volumetric_cost("usage", F.lit(rate).cast("decimal(13,6)"))
    return published.withColumn("cost", F.when(late, cost)).withColumn("tariff_cycle_id", F.when(late, F.lit(cycle).cast("long")))
