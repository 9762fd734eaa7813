"""Published hours and snapshots as labelled time-series samples, and series payloads.

A sample is ``(meter, cycle_id, metric, ts_ms, value, labels)``. Hourly samples are stamped
at the hour start; snapshot gauges at the poll time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifer import config as C
from aquifer.functions.labels import series_key, with_serial
from aquifer.functions.timecols import epoch_ms
from aquifer.operators.labels import label_maps
from aquifer.operators.tariff import daily_charges

SAMPLE_COLUMNS = ["meter", "cycle_id", "metric", "ts_ms", "value", "labels"]


def metric(name: str, prefix: str = C.METRIC_PREFIX) -> str:
    return prefix + name


def batch_serial(published: DataFrame) -> DataFrame:
    """Per meter and publishing cycle: the serial of the batch's latest hour, and its size."""
    return published.groupBy("meter", "cycle_id").agg(
        F.max_by("serial", "hour_start").alias("serial"), F.count(F.lit(1)).alias("hours")
    )


def _unpivot(rows: DataFrame, pairs: list[tuple[str, str]], keep: list[str], optional: list[str]) -> DataFrame:
    """One row per (metric, value) pair of each input row; a pair whose column is listed in
    ``optional`` is left out when its value is null."""
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(v).cast("double").alias("value"),
                F.lit(v in optional).alias("optional"),
            )
            for m, v in pairs
        ]
    )
    long = rows.select(*keep, F.explode(cells).alias("cell"))
    return long.where(~F.col("cell.optional") | F.col("cell.value").isNotNull()).select(
        *keep, "cell.metric", "cell.value"
    )


def hourly_samples(published: DataFrame, meters: DataFrame, prefix: str = C.METRIC_PREFIX) -> DataFrame:
    """Dial, usage and (when priced) cost samples of every published hour.

    Labels are the meter's base labels plus the serial of the hour's publishing batch, taken
    over a window on the batch so the published hours are read once, not joined to
    themselves.
    """
    batch = Window.partitionBy("meter", "cycle_id")
    rows = (
        published.withColumn("batch_serial", F.max_by("serial", "hour_start").over(batch))
        .join(label_maps(meters), "meter", "left")
        .select(
            "meter",
            "cycle_id",
            epoch_ms("hour_start").alias("ts_ms"),
            "total",
            "usage",
            "cost",
            with_serial(F.col("labels"), F.col("batch_serial")).alias("labels"),
        )
    )
    pairs = [
        (metric(C.READING_METRIC, prefix), "total"),
        (metric(C.USAGE_METRIC, prefix), "usage"),
        (metric(C.COST_METRIC, prefix), "cost"),
    ]
    return _unpivot(rows, pairs, ["meter", "cycle_id", "ts_ms", "labels"], ["cost"]).select(*SAMPLE_COLUMNS)


def meter_cycles(responses: DataFrame) -> DataFrame:
    """Each distinct meter poll with the times of its first request (``polled_at``) and its last (``pushed_at``)."""
    return responses.groupBy("meter", "cycle_id").agg(
        F.min("requested_at").alias("polled_at"), F.max("requested_at").alias("pushed_at")
    )


def cycle_balances(account_fetches: DataFrame) -> DataFrame:
    """One balance per account and cycle where the fetch returned one (copies count once)."""
    return (
        account_fetches.where(F.col("current_balance").isNotNull())
        .groupBy("account", "cycle_id")
        .agg(F.any_value("current_balance").alias("balance"))
    )


def snapshot_values(
    polls: DataFrame, meters: DataFrame, effective: DataFrame, account_fetches: DataFrame
) -> DataFrame:
    """Per meter poll (``meter_cycles``) the values of its snapshot gauges, null where unknown."""
    charges = daily_charges(effective)
    tariff = effective.where(F.col("source") != "none").join(charges, "cycle_id").select(
        "cycle_id", "clean_rate", "waste_rate", "water_per_day", "waste_per_day"
    )
    return (
        polls.join(meters.select("meter", "account"), "meter", "left")
        .join(tariff, "cycle_id", "left")
        .join(cycle_balances(account_fetches), ["account", "cycle_id"], "left")
        .select("meter", "cycle_id", epoch_ms("polled_at").alias("ts_ms"), *SNAPSHOT_VALUES)
    )


# Columns of the snapshot gauges and their metrics.
SNAPSHOT_VALUES = {
    "clean_rate": C.TARIFF_CLEAN_RATE_METRIC,
    "waste_rate": C.TARIFF_WASTE_RATE_METRIC,
    "water_per_day": C.TARIFF_WATER_STANDING_METRIC,
    "waste_per_day": C.TARIFF_WASTE_STANDING_METRIC,
    "balance": C.BALANCE_METRIC,
}


def snapshot_samples(
    polls: DataFrame,
    meters: DataFrame,
    effective: DataFrame,
    account_fetches: DataFrame,
    prefix: str = C.METRIC_PREFIX,
) -> DataFrame:
    """Per meter poll: four tariff gauges when a tariff is in effect, one balance gauge when fetched.

    Emitted whether or not the poll publishes hours.
    """
    values = snapshot_values(polls, meters, effective, account_fetches).join(label_maps(meters), "meter", "left")
    pairs = [(metric(name, prefix), column) for column, name in SNAPSHOT_VALUES.items()]
    return _unpivot(values, pairs, ["meter", "cycle_id", "ts_ms", "labels"], list(SNAPSHOT_VALUES)).select(*SAMPLE_COLUMNS)


PAYLOAD_COLUMNS = ["cycle_id", "meter", "metric", "labels", "timestamps", "values", "n"]


def hourly_payloads(published: DataFrame, meters: DataFrame, prefix: str = C.METRIC_PREFIX) -> DataFrame:
    """The dial, usage and cost series of every published batch, in order of time.

    A batch is packed first, at most one poll's window of hours, and its labels are made once.
    """
    batches = published.groupBy("meter", "cycle_id").agg(
        F.sort_array(F.collect_list(F.struct(epoch_ms("hour_start").alias("ts_ms"), "total", "usage", "cost"))).alias("hours"),
        F.max_by("serial", "hour_start").alias("serial"),
    )
    labelled = batches.join(label_maps(meters), "meter", "left").withColumn(
        "labels", with_serial(F.col("labels"), F.col("serial"))
    )
    priced = F.filter("hours", lambda h: h["cost"].isNotNull())
    series = [
        F.struct(
            F.lit(metric(name, prefix)).alias("metric"),
            F.transform(hours, lambda h: h["ts_ms"]).alias("timestamps"),
            F.transform(hours, lambda h: h[column].cast("double")).alias("values"),
        )
        for name, column, hours in [
            (C.READING_METRIC, "total", F.col("hours")),
            (C.USAGE_METRIC, "usage", F.col("hours")),
            (C.COST_METRIC, "cost", priced),
        ]
    ]
    packed = labelled.select("meter", "cycle_id", "labels", F.explode(F.array(*series)).alias("s"))
    rows = packed.select("cycle_id", "meter", "s.metric", "labels", "s.timestamps", "s.values")
    return rows.withColumn("n", F.size("timestamps")).where("n > 0").select(*PAYLOAD_COLUMNS)


def snapshot_payloads(snapshots: DataFrame) -> DataFrame:
    """Snapshot samples as series of one point each."""
    return snapshots.select(
        "cycle_id", "meter", "metric", "labels",
        F.array("ts_ms").alias("timestamps"), F.array("value").alias("values"), F.lit(1).alias("n"),
    )


def series_payloads(published: DataFrame, snapshots: DataFrame, meters: DataFrame) -> DataFrame:
    """One row per cycle, meter and metric with time-ordered, aligned timestamps and values."""
    return hourly_payloads(published, meters).unionByName(snapshot_payloads(snapshots))


def batch_summary(published: DataFrame) -> DataFrame:
    """Per meter and publishing cycle: hours, first and last hour (the new HWM), dial at the last
    hour, and the hourly samples: dial and usage of every hour, cost of every priced one."""
    return published.groupBy("meter", "cycle_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.max_by("total", "hour_start").alias("last_total"),
        (2 * F.count(F.lit(1)) + F.count("cost")).alias("hourly"),
    )


def snapshot_counts(values: DataFrame) -> DataFrame:
    """How many snapshot samples each meter poll sends (``snapshot``), from ``snapshot_values``."""
    known = [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in SNAPSHOT_VALUES]
    return values.select("meter", "cycle_id", sum(known[1:], known[0]).cast("long").alias("snapshot"))


def push_summary(published: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``batch_summary`` plus the samples sent for the meter in that cycle, hourly and snapshot.

    ``snapshots`` are the ``snapshot_counts``. Samples are counted, not built.
    """
    counted = batch_summary(published).join(snapshots, ["meter", "cycle_id"], "left")
    return counted.select(
        "meter",
        "cycle_id",
        "hours",
        "first_hour",
        "last_hour",
        "last_total",
        (F.col("hourly") + F.coalesce("snapshot", F.lit(0))).cast("long").alias("samples"),
    )


def ingest_volume_by_tenant(published: DataFrame, snapshots: DataFrame, meters: DataFrame) -> DataFrame:
    """Samples sent per tenant and cycle, hourly and snapshot apart, with the meters sending.

    ``snapshots`` are the ``snapshot_counts``.
    """
    hourly = batch_summary(published).select("meter", "cycle_id", "hourly")
    counts = hourly.join(snapshots.where("snapshot > 0"), ["meter", "cycle_id"], "full")
    tenants = counts.join(meters.select("meter", "tenant"), "meter", "left")
    return tenants.groupBy("tenant", "cycle_id").agg(
        F.coalesce(F.sum("hourly"), F.lit(0)).cast("long").alias("hourly"),
        F.coalesce(F.sum("snapshot"), F.lit(0)).cast("long").alias("snapshot"),
        F.count_distinct("meter").alias("meters"),
    )


def series_cardinality_by_tenant(samples: DataFrame, meters: DataFrame) -> DataFrame:
    """Distinct series (metric and whole label map) and samples per tenant."""
    keyed = samples.select("meter", series_key("metric", "labels").alias("series")).join(
        meters.select("meter", "tenant"), "meter", "left"
    )
    return keyed.groupBy("tenant").agg(
        F.count_distinct("series").alias("series"), F.count(F.lit(1)).alias("samples")
    )
