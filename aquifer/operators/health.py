"""Collector health from the cycle log, and each meter's carried-forward status.

The cycle log has one row per meter and poll cycle a collector ran (copies possible); a new
``run_id`` means the collector restarted. Everything here groups by meter, whose history is
bounded by its polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifer import config as C
from aquifer.functions.text import balance_text, future_time, gbp_text, litres_text, past_time
from aquifer.functions.timecols import epoch_seconds, whole_seconds
from aquifer.operators.tariff import FIGURES, per_day, volumetric_rate


def cycle_log_scan(cycle_log: DataFrame) -> DataFrame:
    """One row per meter and cycle (copies count once), with crash flag and duration."""
    rows = cycle_log.groupBy("meter", "cycle_id").agg(
        *[F.any_value(c).alias(c) for c in ["run_id", "started_at", "ended_at", "ok", "samples_pushed"]]
    )
    return rows.select(
        "meter",
        "cycle_id",
        "run_id",
        "started_at",
        "ended_at",
        "ok",
        "samples_pushed",
        F.col("ended_at").isNull().alias("in_progress"),
        F.when(F.col("ended_at").isNotNull(), whole_seconds("started_at", "ended_at")).alias("duration_s"),
    )


def _finished_order() -> Column:
    return F.when(F.col("ended_at").isNotNull(), F.struct("ended_at", "cycle_id"))


def run_aggregates(scan: DataFrame) -> DataFrame:
    """Per meter and collector run: the health figures of that run."""
    return scan.groupBy("meter", "run_id").agg(
        F.max("started_at").alias("last_attempt"),
        F.coalesce(F.max_by(F.col("ok"), _finished_order()), F.lit(False)).alias("last_ok"),
        F.max(F.when(F.col("ok"), F.col("ended_at"))).alias("last_success"),
        F.sum("samples_pushed").cast("long").alias("samples"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.max_by(F.col("ended_at").isNull(), F.struct("started_at", "cycle_id")).alias("in_progress"),
        F.max("ended_at").alias("last_end"),
    )


def cycle_health(scan: DataFrame, interval_s: int = C.POLL_INTERVAL_S) -> DataFrame:
    """Per meter, the health of its latest collector run (latest start, ties to the greater run)."""
    return latest_run_health(run_aggregates(scan), interval_s)


def latest_run_health(runs: DataFrame, interval_s: int = C.POLL_INTERVAL_S) -> DataFrame:
    """From per-run aggregates, each meter's latest run as a health row."""
    latest = runs.groupBy("meter").agg(
        F.max_by(F.struct(*[c for c in runs.columns if c != "meter"]), F.struct("last_attempt", "run_id")).alias("r")
    )
    return latest.select(
        "meter",
        F.col("r.run_id").alias("run_id"),
        F.when(F.col("r.last_ok"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("up"),
        F.col("r.last_attempt").alias("last_attempt"),
        F.col("r.last_success").alias("last_success"),
        F.col("r.samples").alias("samples"),
        F.col("r.failures").alias("failures"),
        F.col("r.in_progress").alias("in_progress"),
        (F.col("r.last_end") + F.make_dt_interval(secs=F.lit(interval_s))).alias("next_poll"),
    )


def collector_restarts(scan: DataFrame) -> DataFrame:
    """Per meter and collector run: its span, cycles, failures, crashes and samples, numbered."""
    runs = scan.groupBy("meter", "run_id").agg(
        F.min("cycle_id").alias("first_cycle"),
        F.max("cycle_id").alias("last_cycle"),
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.count_if(F.col("ended_at").isNull()).alias("crashed"),
        F.sum("samples_pushed").cast("long").alias("samples"),
    )
    run_no = F.row_number().over(Window.partitionBy("meter").orderBy("first_cycle", "run_id")).cast("int")
    return runs.select(
        "meter", "run_id", run_no.alias("run_no"), "first_cycle", "last_cycle", "cycles", "failures", "crashed", "samples"
    )


def cycle_failure_streaks(scan: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed cycles per meter (a success or an unknown ends a run)."""
    failed = F.col("ok") == F.lit(False)
    w = Window.partitionBy("meter").orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, 0)
    marked = scan.select(
        "meter", "cycle_id", F.coalesce(failed, F.lit(False)).alias("failed"),
        F.sum(F.when(F.coalesce(failed, F.lit(False)), 0).otherwise(1)).over(w).alias("streak"),
    )
    return (
        marked.where("failed")
        .groupBy("meter", "streak")
        .agg(F.min("cycle_id").alias("first_cycle"), F.max("cycle_id").alias("last_cycle"), F.count(F.lit(1)).alias("cycles"))
        .drop("streak")
    )


STATUS_FIELDS = ["hwm", "push_at", "dial", *FIGURES, "balance"]


def status_updates(
    polls: DataFrame, summary: DataFrame, effective: DataFrame, balances: DataFrame, meters: DataFrame
) -> DataFrame:
    """What each meter poll says of each status field, null where it says nothing.

    ``polls`` is one row per meter and cycle with ``pushed_at``; ``summary`` is the push summary;
    ``balances`` one balance per account and cycle.
    """
    known = polls.join(meters.select("meter", "account"), "meter", "left").join(
        summary.select("meter", "cycle_id", "last_hour", "last_total"), ["meter", "cycle_id"], "left"
    )
    return (
        known.join(effective.select("cycle_id", *FIGURES), "cycle_id", "left")
        .join(balances, ["account", "cycle_id"], "left")
        .select(
            "meter",
            "cycle_id",
            F.col("last_hour").alias("hwm"),
            F.when(F.col("last_hour").isNotNull(), F.col("pushed_at")).alias("push_at"),
            F.col("last_total").cast("double").alias("dial"),
            *FIGURES,
            "balance",
        )
    )


def saved_status(progress: DataFrame) -> DataFrame:
    """The status fields that the saved progress of each meter holds."""
    return progress.select("meter", "hwm", F.col("last_push_at").alias("push_at"), F.col("last_total").alias("dial"))


def last_known_status(updates: DataFrame, progress: DataFrame) -> DataFrame:
    """Per meter poll, each status field carried forward from its latest known value.

    A seed row before the first cycle of a meter carries its saved progress.
    """
    seeds = saved_status(progress).join(updates.select("meter").distinct(), "meter", "left_semi")
    rows = updates.withColumn("seed", F.lit(False)).unionByName(
        seeds.withColumn("seed", F.lit(True)), allowMissingColumns=True
    )
    w = Window.partitionBy("meter").orderBy(F.col("cycle_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = rows.select(
        "meter", "cycle_id", "seed", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in STATUS_FIELDS]
    )
    return carried.where(~F.col("seed")).drop("seed")


def newest_updates(updates: DataFrame) -> DataFrame:
    """Per meter and status field the newest known value with its cycle, as ``struct(cycle_id, value)``.

    These rows can be merged: the same function over several of them, made for different cycles,
    gives what one pass over all cycles gives (``merged_updates``).
    """
    return updates.groupBy("meter").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("cycle_id", F.col(c).alias("value")))).alias(c) for c in STATUS_FIELDS]
    )


def merged_updates(newest: DataFrame) -> DataFrame:
    """One row per meter out of several results of ``newest_updates``."""
    return newest.groupBy("meter").agg(*[F.max(c).alias(c) for c in STATUS_FIELDS])


def current_status(newest: DataFrame, progress: DataFrame) -> DataFrame:
    """Each meter's status now: the newest known value of every field, else that of the saved progress.

    Equals the row of ``last_known_status`` with the meter's greatest cycle, from one aggregation
    instead of a running window over all polls.
    """
    saved = saved_status(progress).select("meter", *[F.col(c).alias(f"saved_{c}") for c in ("hwm", "push_at", "dial")])
    return newest.join(saved, "meter", "left").select(
        "meter",
        *[F.coalesce(f"{c}.value", f"saved_{c}").alias(c) for c in ("hwm", "push_at", "dial")],
        *[F.col(f"{c}.value").alias(c) for c in (*FIGURES, "balance")],
    )


def health_samples(health: DataFrame, status: DataFrame, prefix: str = C.METRIC_PREFIX) -> DataFrame:
    """The eight collector self-metrics of each meter with their kind; unset values are 0.

    ``status`` is the ``current_status``, one row per meter, here and in the two reports below.
    """
    rows = health.join(status, "meter", "left")
    values = {
        "exporter_up": F.col("up"),
        "exporter_last_success_timestamp_seconds": epoch_seconds("last_success"),
        "exporter_last_run_timestamp_seconds": epoch_seconds("last_attempt"),
        "exporter_last_pushed_hour_timestamp_seconds": epoch_seconds("hwm"),
        "exporter_last_new_data_push_timestamp_seconds": epoch_seconds("push_at"),
        "exporter_last_pushed_reading_litres": F.col("dial"),
        "exporter_samples_pushed_total": F.col("samples"),
        "exporter_push_errors_total": F.col("failures"),
    }
    cells = F.array(
        *[
            F.struct(
                F.lit(prefix + name).alias("metric"),
                F.lit(kind).alias("kind"),
                F.coalesce(values[name].cast("double"), F.lit(0.0)).alias("value"),
            )
            for name, kind in C.SELF_METRICS
        ]
    )
    return rows.select("meter", F.explode(cells).alias("c")).select("meter", "c.metric", "c.kind", "c.value")


def freshness_alerts(
    health: DataFrame,
    status: DataFrame,
    now: Column,
    success_h: float = 2,
    data_h: float = 48,
    hwm_h: float = 72,
) -> DataFrame:
    """One row per meter and firing rule: no recent success, no recent new data, or an old HWM.

    A rule fires when its time was never set or is strictly older than its threshold.
    """
    rows = health.join(status, "meter", "left")
    rules = [("no_success", "last_success", success_h), ("no_new_data", "push_at", data_h), ("stale_hwm", "hwm", hwm_h)]

    def age_us(c: str) -> Column:
        return F.unix_micros(now) - F.unix_micros(F.col(c))

    cells = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(c).alias("last_at"),
                (F.col(c).isNull() | (age_us(c) > F.lit(int(h * 3_600_000_000)))).alias("fires"),
            )
            for rule, c, h in rules
        ]
    )
    flagged = rows.select("meter", F.explode(cells).alias("r")).where("r.fires")
    return flagged.select(
        "meter", F.col("r.rule").alias("rule"), F.col("r.last_at").alias("last_at"),
        F.when(F.col("r.last_at").isNotNull(), whole_seconds(F.col("r.last_at"), now)).alias("age_s"),
    )


def status_report(health: DataFrame, status: DataFrame, now: Column) -> DataFrame:
    """One human-readable status row per meter, as a collector's status page shows it."""
    rows = health.join(status, "meter", "left")
    rate = volumetric_rate()
    return rows.select(
        "meter",
        F.when(F.col("up") == 1, F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
        past_time(F.col("last_attempt"), now).alias("last_run"),
        past_time(F.col("last_success"), now).alias("last_success"),
        past_time(F.col("hwm"), now).alias("last_pushed_hour"),
        past_time(F.col("push_at"), now).alias("last_new_data_push"),
        F.when(F.col("in_progress"), F.lit("in progress")).otherwise(future_time(F.col("next_poll"), now)).alias(
            "next_poll"
        ),
        litres_text(F.col("dial")).alias("last_reading"),
        gbp_text(F.col("clean_rate"), "/m³").alias("clean_water_rate"),
        gbp_text(F.col("waste_rate"), "/m³").alias("wastewater_rate"),
        gbp_text(rate, "/m³").alias("volumetric_rate"),
        gbp_text(per_day("water_fixed"), "/day").alias("water_standing_charge"),
        gbp_text(per_day("waste_fixed"), "/day").alias("wastewater_standing_charge"),
        balance_text(F.col("balance")).alias("account_balance"),
        F.col("samples").alias("samples_pushed"),
        F.col("failures").alias("push_errors"),
    )
