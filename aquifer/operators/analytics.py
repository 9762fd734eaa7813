"""Reports over published hours: consumption, bills, load shape, leaks, swaps, gaps and audits.

Most reports group by tenant and local day. Tenants are few and skewed, so every such
report is a grouped aggregate whose partial runs map-side; ranked reports are computed in
salted buckets first, so no single task sorts a hot tenant's whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifer.config import LOCAL_ZONE
from aquifer.functions.timecols import MICROS_PER_HOUR, local_date, local_hour, local_midnight, plus_hours

def with_tenant(published: DataFrame, meters: DataFrame) -> DataFrame:
    return published.join(meters.select("meter", "tenant"), "meter")


def daily_usage_by_tenant(published: DataFrame, meters: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Litres per tenant and local day, with the meters and hours contributing."""
    rows = with_tenant(published, meters).withColumn("day", local_date("hour_start", zone))
    return rows.groupBy("tenant", "day").agg(
        F.coalesce(F.sum("usage"), F.lit(0)).cast("long").alias("litres"),
        F.count_distinct("meter").alias("meters"),
        F.count(F.lit(1)).alias("hours"),
    )


def hourly_usage_profile(published: DataFrame, meters: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Mean litres per meter-hour for each tenant and local clock hour."""
    rows = with_tenant(published, meters).withColumn("hour_of_day", local_hour("hour_start", zone))
    return rows.groupBy("tenant", "hour_of_day").agg(
        F.avg("usage").alias("avg_litres"), F.count(F.lit(1)).alias("rows")
    )


def daily_bill_per_meter(published: DataFrame, charges: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per meter and local day: volumetric cost of its hours plus both standing charges.

    Standing charges come from the latest cycle that published into the day.
    """
    days = published.withColumn("day", local_date("hour_start", zone)).groupBy("meter", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("cost").alias("priced_hours"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(22,6)").alias("volumetric"),
        F.max("cycle_id").alias("cycle_id"),
    )
    standing = charges.select("cycle_id", (F.col("water_per_day") + F.col("waste_per_day")).alias("standing"))
    billed = days.join(standing, "cycle_id", "left")
    return billed.select(
        "meter",
        "day",
        "hours",
        "priced_hours",
        "volumetric",
        F.col("standing").cast("decimal(13,4)").alias("standing"),
        (F.col("volumetric") + F.col("standing")).cast("decimal(23,6)").alias("total"),
    )


def top_consumers(published: DataFrame, meters: DataFrame, k: int = 10, zone: str = LOCAL_ZONE, salt: int = 64) -> DataFrame:
    """The ``k`` meters using most water per tenant and local day (ties by meter id).

    Ranked in two steps: the top ``k`` of each salted bucket of meters, then the top ``k`` of
    those survivors, which is exact and bounds every sort to ``salt * k`` rows per day.
    """
    litres = (
        with_tenant(published, meters)
        .withColumn("day", local_date("hour_start", zone))
        .groupBy("tenant", "day", "meter")
        .agg(F.sum("usage").cast("long").alias("litres"))
    )
    order = [F.col("litres").desc_nulls_last(), F.col("meter").asc()]
    bucket = F.pmod(F.xxhash64("meter"), F.lit(salt))
    local_rank = F.row_number().over(Window.partitionBy("tenant", "day", "bucket").orderBy(*order))
    survivors = litres.withColumn("bucket", bucket).withColumn("r", local_rank).where(F.col("r") <= k)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("tenant", "day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "tenant", "day", F.col("rank").cast("int"), "meter", "litres"
    )


NIGHT_HOURS = [1, 2, 3, 4]


def night_flow_leak_candidates(published: DataFrame, min_litres: int = 1, zone: str = LOCAL_ZONE) -> DataFrame:
    """Meter days whose four small-hours readings (local 01:00-04:59) are all published and flowing."""
    night = published.withColumn("clock", local_hour("hour_start", zone)).where(F.col("clock").isin(NIGHT_HOURS))
    nights = night.withColumn("day", local_date("hour_start", zone)).groupBy("meter", "day").agg(
        F.count_distinct("clock").alias("clocks"),
        F.count_if(~(F.col("usage") >= min_litres) | F.col("usage").isNull()).alias("dry"),
        F.min("usage").alias("min_night"),
        F.sum("usage").alias("sum_night"),
    )
    return nights.where((F.col("clocks") == len(NIGHT_HOURS)) & (F.col("dry") == 0)).select(
        "meter", "day", F.col("min_night").cast("long"), F.col("sum_night").cast("long")
    )


def meter_swaps(hours: DataFrame) -> DataFrame:
    """Hours where a meter's serial changes from the previous final hour: a physical swap."""
    finals = hours.where(~F.col("is_estimated") & F.col("serial").isNotNull())
    latest = finals.groupBy("meter", "hour_start").agg(
        F.max_by(F.struct("serial", "total"), "cycle_id").alias("r")
    )
    w = Window.partitionBy("meter").orderBy("hour_start")
    seq = latest.select(
        "meter",
        "hour_start",
        F.col("r.serial").alias("new_serial"),
        F.col("r.total").alias("new_total"),
        F.lag("r.serial").over(w).alias("old_serial"),
        F.lag("r.total").over(w).alias("old_total"),
    )
    return seq.where(F.col("old_serial").isNotNull() & (F.col("old_serial") != F.col("new_serial"))).select(
        "meter", "hour_start", "old_serial", "new_serial", "old_total", "new_total"
    )


def dial_usage_mismatch(published: DataFrame) -> DataFrame:
    """Published hours whose dial movement since the previous hour differs from their usage."""
    w = Window.partitionBy("meter").orderBy("hour_start")
    seq = published.select(
        "meter",
        "hour_start",
        "usage",
        "total",
        F.lag("hour_start").over(w).alias("prev_hour"),
        F.lag("total").over(w).alias("prev_total"),
    )
    paired = seq.where(F.unix_micros("hour_start") - F.unix_micros("prev_hour") == F.lit(MICROS_PER_HOUR))
    delta = (F.col("total") - F.col("prev_total")).alias("dial_delta")
    rows = paired.select("meter", "hour_start", "usage", delta)
    return rows.where(F.col("dial_delta").isNull() | ~F.col("dial_delta").eqNullSafe(F.col("usage")))


def estimate_accuracy(published: DataFrame, hours: DataFrame) -> DataFrame:
    """For published hours first seen as estimates: the last estimate, the final value and the error."""
    estimates = hours.where(F.col("is_estimated")).select(
        "meter", "hour_start", F.col("cycle_id").alias("est_cycle"), F.col("usage").alias("est_usage")
    )
    pub = published.select("meter", "hour_start", F.col("cycle_id").alias("pub_cycle"), F.col("usage").alias("final"))
    seen = pub.join(estimates, ["meter", "hour_start"]).where(F.col("est_cycle") < F.col("pub_cycle"))
    agg = seen.groupBy("meter", "hour_start").agg(
        F.max_by("est_usage", "est_cycle").alias("estimate"),
        F.any_value("final").alias("final"),
        F.count(F.lit(1)).alias("cycles_estimated"),
    )
    return agg.select(
        "meter", "hour_start", "estimate", "final", (F.col("estimate") - F.col("final")).alias("error"), "cycles_estimated"
    )


def final_value_revisions(published: DataFrame, hours: DataFrame) -> DataFrame:
    """Published hours that a later poll revised; the earliest differing revision."""
    later = hours.where(~F.col("is_estimated")).select(
        "meter", "hour_start", F.col("cycle_id").alias("rev_cycle"), F.col("usage").alias("rev_usage"),
        F.col("total").alias("rev_total"),
    )
    pub = published.select(
        "meter", "hour_start", F.col("cycle_id").alias("published_cycle"),
        F.col("usage").alias("published_usage"), F.col("total").alias("published_total"),
    )
    differs = ~F.col("rev_usage").eqNullSafe(F.col("published_usage")) | ~F.col("rev_total").eqNullSafe(
        F.col("published_total")
    )
    revised = pub.join(later, ["meter", "hour_start"]).where((F.col("rev_cycle") > F.col("published_cycle")) & differs)
    first = revised.groupBy("meter", "hour_start").agg(
        F.any_value("published_cycle").alias("published_cycle"),
        F.any_value("published_usage").alias("published_usage"),
        F.any_value("published_total").alias("published_total"),
        F.min_by(F.struct("rev_cycle", "rev_usage", "rev_total"), "rev_cycle").alias("r"),
    )
    return first.select(
        "meter", "hour_start", "published_cycle", "published_usage", "published_total",
        F.col("r.rev_cycle").alias("revised_cycle"), F.col("r.rev_usage").alias("revised_usage"),
        F.col("r.rev_total").alias("revised_total"),
    )


def published_hour_gaps(published: DataFrame) -> DataFrame:
    """Maximal runs of unpublished hours between each meter's first and last published hour."""
    w = Window.partitionBy("meter").orderBy("hour_start")
    seq = published.select("meter", "hour_start", F.lead("hour_start").over(w).alias("next_hour"))
    span = (F.unix_micros("next_hour") - F.unix_micros("hour_start")) / F.lit(MICROS_PER_HOUR)
    gaps = seq.where(F.col("next_hour").isNotNull()).withColumn("span", span.cast("long")).where(F.col("span") > 1)
    return gaps.select(
        "meter",
        plus_hours("hour_start", 1).alias("gap_start"),
        plus_hours("next_hour", -1).alias("gap_end"),
        (F.col("span") - 1).alias("hours"),
    )


def usage_quantiles_by_tenant(published: DataFrame, meters: DataFrame, zone: str = LOCAL_ZONE, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of hourly usage per tenant and local day.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error ``1 / accuracy``
    and returns values that occur in the group.
    """
    rows = with_tenant(published, meters).where(F.col("usage").isNotNull()).withColumn(
        "day", local_date("hour_start", zone)
    )
    q = rows.groupBy("tenant", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("usage", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("tenant", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def reporting_meters_approx(published: DataFrame, meters: DataFrame, zone: str = LOCAL_ZONE, lg_k: int = 14) -> DataFrame:
    """Approximate distinct meters publishing per tenant and local day, from mergeable HLL sketches."""
    rows = with_tenant(published, meters).withColumn("day", local_date("hour_start", zone))
    sketches = rows.groupBy("tenant", "day").agg(F.hll_sketch_agg("meter", lg_k).alias("sketch"))
    return sketches.select("tenant", "day", F.hll_sketch_estimate("sketch").cast("long").alias("meters"))


def finalisation_lag_profile(published: DataFrame, polls: DataFrame, meters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per tenant of the hours between an hour and the poll that published it."""
    lagged = published.join(polls, ["meter", "cycle_id"]).select(
        "meter",
        ((F.unix_micros("polled_at") - F.unix_micros("hour_start")) / F.lit(float(MICROS_PER_HOUR))).alias("lag_h"),
    )
    rows = lagged.join(meters.select("meter", "tenant"), "meter")
    q = rows.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lag_h", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("tenant", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def accounts_in_debt(account_fetches: DataFrame, meters: DataFrame) -> DataFrame:
    """Accounts whose latest known balance is negative, with how many meters they cover."""
    latest = (
        account_fetches.where(F.col("current_balance").isNotNull())
        .groupBy("account")
        .agg(F.max_by(F.struct("cycle_id", "current_balance"), F.struct("cycle_id", "fetched_at")).alias("l"))
        .select("account", F.col("l.cycle_id").alias("cycle_id"), F.col("l.current_balance").alias("balance"))
    )
    covered = meters.groupBy("account").agg(F.count(F.lit(1)).alias("meters"))
    debt = latest.where(F.col("balance") < 0).join(covered, "account", "left")
    return debt.select("account", "cycle_id", "balance", F.coalesce("meters", F.lit(0)).cast("long").alias("meters"))


def dial_steps(published: DataFrame, *keep: str) -> DataFrame:
    """What each reading adds to its meter's dial (``increase``), with the columns to ``keep``.

    A meter's first reading adds nothing, nor does one after an unknown dial; after a drop the whole
    dial counts.
    """
    w = Window.partitionBy("meter").orderBy("hour_start")
    steps = published.select("meter", "hour_start", "total", *keep, F.lag("total").over(w).alias("prev"))
    added = F.when(F.col("total") >= F.col("prev"), F.col("total") - F.col("prev")).when(
        F.col("prev").isNotNull(), F.col("total")
    )
    return steps.select("meter", "hour_start", *keep, added.alias("increase"))


def counter_increase(published: DataFrame, bucket: str = "hour", zone: str = LOCAL_ZONE) -> DataFrame:
    """Litres and litres per second per meter and local hour or day, from the dial counter.

    Each reading after a meter's first contributes its dial minus the previous dial, or its
    own dial after a drop (a reset, such as a meter swap); there is no extrapolation.
    """
    contrib = dial_steps(published).withColumnRenamed("increase", "inc")
    if bucket == "hour":
        keyed = contrib.withColumn("bucket_start", F.col("hour_start")).withColumn("seconds", F.lit(3600))
    elif bucket == "day":
        day = local_date("hour_start", zone)
        keyed = contrib.withColumn("day", day).withColumn("bucket_start", local_midnight("day", zone)).withColumn(
            "seconds", F.unix_seconds(local_midnight(F.date_add("day", 1), zone)) - F.unix_seconds("bucket_start")
        )
    else:
        raise ValueError("bucket must be 'hour' or 'day'")
    sums = keyed.groupBy("meter", "bucket_start").agg(
        F.coalesce(F.sum("inc"), F.lit(0)).cast("long").alias("increase"), F.any_value("seconds").alias("seconds")
    )
    return sums.select("meter", "bucket_start", "increase", (F.col("increase") / F.col("seconds")).alias("per_second"))


def feed_profile(hours: DataFrame) -> DataFrame:
    """Per meter and poll: counts of all, final and estimated hours, span, first estimate,
    and the three earliest and three latest hours (ascending)."""
    group = Window.partitionBy("meter", "cycle_id")
    ranked = hours.select(
        "meter",
        "cycle_id",
        "hour_start",
        "is_estimated",
        F.row_number().over(group.orderBy(F.col("hour_start").asc())).alias("from_start"),
        F.row_number().over(group.orderBy(F.col("hour_start").desc())).alias("from_end"),
    )
    prof = ranked.groupBy("meter", "cycle_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("is_estimated")).alias("n_final"),
        F.count_if(F.col("is_estimated")).alias("n_estimated"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.min(F.when(F.col("is_estimated"), F.col("hour_start"))).alias("first_estimated"),
        F.array_sort(F.collect_list(F.when(F.col("from_start") <= 3, F.col("hour_start")))).alias("head"),
        F.array_sort(F.collect_list(F.when(F.col("from_end") <= 3, F.col("hour_start")))).alias("tail"),
    )
    return prof


def samples_at(samples: DataFrame, metric: str, start_ms: int, end_ms: int, step_ms: int, lookback_ms: int) -> DataFrame:
    """Evaluate one metric on the grid ``start + k * step <= end``, per meter and serial label.

    Each grid point takes the latest sample with ``t - lookback < ts_ms <= t``. A sample
    answers for the grid points from its own time until the next sample of its series or the
    end of the lookback, whichever is first, so exploding exactly those points produces the
    output without pairing every sample with every point.
    """
    if step_ms <= 0 or lookback_ms <= 0:
        raise ValueError("step and lookback must be positive")
    series = samples.where(F.col("metric") == metric).select(
        "meter", F.col("labels")["serial"].alias("serial"), "ts_ms", "value"
    )
    w = Window.partitionBy("meter", "serial").orderBy("ts_ms")
    valid_to = F.least(
        F.coalesce(F.lead("ts_ms").over(w) - 1, F.lit(end_ms)), F.col("ts_ms") + (lookback_ms - 1), F.lit(end_ms)
    )
    spans = series.select("meter", "serial", "ts_ms", "value", valid_to.alias("valid_to"))
    first_k = F.greatest(F.ceil((F.col("ts_ms") - start_ms) / F.lit(step_ms)), F.lit(0)).cast("long")
    last_k = F.floor((F.col("valid_to") - start_ms) / F.lit(step_ms)).cast("long")
    bounded = spans.select("*", first_k.alias("k0"), last_k.alias("k1")).where(
        (F.col("k0") <= F.col("k1")) & F.lit(start_ms <= end_ms)
    )
    points = bounded.select(
        "meter", "serial", "ts_ms", "value", F.explode(F.sequence("k0", "k1")).alias("k")
    )
    return points.select(
        "meter",
        "serial",
        (F.lit(start_ms) + F.col("k") * F.lit(step_ms)).alias("t_ms"),
        F.col("ts_ms").alias("sample_ts_ms"),
        "value",
    )


def best_known_hours(published: DataFrame, hours: DataFrame) -> DataFrame:
    """The fullest usage series per meter: published values, else the newest reading of the hour.

    ``status`` is ``published``, ``final`` (final, but not published) or ``estimated``. Both inputs
    meet in one aggregation by meter and hour, combined before the shuffle.
    """
    values = ["cycle_id", "usage", "total"]
    readings = hours.select("meter", "hour_start", F.struct(F.lit(False).alias("sent"), *values, "is_estimated").alias("r"))
    sent = published.select(
        "meter", "hour_start", F.struct(F.lit(True).alias("sent"), *values, F.lit(False).alias("is_estimated")).alias("r")
    )
    best = readings.unionByName(sent).groupBy("meter", "hour_start").agg(F.max("r").alias("r"))
    status = F.when(F.col("r.sent"), "published").when(F.col("r.is_estimated"), "estimated").otherwise("final")
    return best.select("meter", "hour_start", "r.usage", "r.total", status.alias("status"), "r.cycle_id")


def daily_usage_vs_norm(published: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Litres of each complete local day against the median of the meter's earlier complete days.

    A day is complete when each of its 23, 24 or 25 hours is published with a usage.
    """
    days = published.groupBy("meter", local_date("hour_start", zone).alias("day")).agg(
        F.sum("usage").alias("litres"), F.count("usage").alias("hours")
    )
    length = F.unix_micros(local_midnight(F.date_add("day", 1), zone)) - F.unix_micros(local_midnight("day", zone))
    earlier = Window.partitionBy("meter").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    compared = days.where(F.col("hours") * MICROS_PER_HOUR == length).select(
        "meter",
        "day",
        "litres",
        F.count("litres").over(earlier).alias("earlier_days"),
        F.percentile("litres", F.lit(0.5)).over(earlier).alias("norm"),
    )
    ratio = F.when(F.col("norm") != 0, F.col("litres") / F.col("norm"))
    return compared.where("earlier_days > 0").withColumn("ratio", ratio)


def publication_blockers(hours: DataFrame, advances: DataFrame, progress: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimated hours that held back later final hours, with how long and how many.

    ``advances`` tells how far each cycle of the replay published; before its first one a meter
    stands at its saved ``progress``. ``lost_at`` is when the hour leaves the 7-day history.
    """
    reached = Window.partitionBy("meter").orderBy("cycle_id")
    polls = hours.select("meter", "cycle_id").distinct().join(advances, ["meter", "cycle_id"], "left")
    polls = polls.withColumn("sent_to", F.last("hwm_after", ignorenulls=True).over(reached))
    polls = polls.withColumn("last_poll", F.max("cycle_id").over(Window.partitionBy("meter")))
    marks = polls.join(progress.select("meter", "hwm"), "meter", "left").select(
        "meter", "cycle_id", "last_poll", F.coalesce("sent_to", "hwm").alias("mark")
    )
    pending = hours.join(marks, ["meter", "cycle_id"]).where("mark is null or hour_start > mark")
    poll = Window.partitionBy("meter", "cycle_id")
    blocked = pending.withColumn("blocking_hour", F.min(F.when(F.col("is_estimated"), F.col("hour_start"))).over(poll))
    held = blocked.where("not is_estimated and hour_start > blocking_hour")
    per_poll = held.groupBy("meter", "cycle_id", "blocking_hour").agg(
        F.count(F.lit(1)).alias("held"), F.first("last_poll").alias("last_poll")
    )
    return per_poll.groupBy("meter", "blocking_hour").agg(
        F.min("cycle_id").alias("first_cycle"),
        F.max("cycle_id").alias("last_cycle"),
        F.count(F.lit(1)).alias("cycles"),
        F.max("held").alias("max_held"),
        (F.max("cycle_id") == F.max("last_poll")).alias("open"),
        local_midnight(F.date_add(local_date("blocking_hour", zone), 7), zone).alias("lost_at"),
    )


def with_published(blockers: DataFrame, published: DataFrame) -> DataFrame:
    """Whether each blocking hour was published in the end."""
    sent = published.select("meter", F.col("hour_start").alias("blocking_hour"), F.lit(True).alias("published"))
    found = blockers.join(sent, ["meter", "blocking_hour"], "left").withColumn("published", F.coalesce("published", F.lit(False)))
    return found.select(
        "meter", "blocking_hour", "first_cycle", "last_cycle", "cycles", "max_held", "published", "open", "lost_at"
    )
