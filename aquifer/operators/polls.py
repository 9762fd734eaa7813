"""The replay of all polls on arrays: which hours each poll publishes, without one row per hour.

Publishing depends on the high-water mark (HWM) that all earlier polls left, a sequence per meter.
What a poll does to any HWM follows from its estimated hours alone, so only that field of its lines
is read, and a meter's polls are folded in order inside one aggregation. The lines themselves are
then cut to the hours that their poll publishes before they become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifer.config import LOCAL_ZONE
from aquifer.functions.timecols import MICROS_PER_HOUR, local_midnight
from aquifer.operators.readings import guard_keeps, one_per_hour
from aquifer.operators.selection import CYCLE, LONG_MIN
from aquifer.sources.responses import is_usable, n_lines

# After every hour, yet far enough from the end of the range to calculate with.
FAR = 2**62
NO_ADVANCES = "array<struct<cycle_id: bigint, hwm_before: bigint, hwm_after: bigint>>"


def estimated_places() -> Column:
    """The places of a response's estimated lines."""
    return F.filter(F.transform("lines.is_estimated", lambda e, at: F.when(e, at)), lambda at: at.isNotNull())


def chunks(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per usable response its first hour, its number of hours and the places of estimated ones."""
    return responses.where(is_usable() & guard_keeps(zone)).select(
        *CYCLE,
        F.struct(
            F.unix_micros(local_midnight("chunk_start", zone)).alias("first"),
            n_lines().alias("n"),
            estimated_places().alias("estimated"),
        ).alias("chunk"),
    )


def hours_before(first: Column, end: Column) -> Column:
    """How many hours counted from ``first`` start before ``end``, none if it comes first."""
    return F.greatest(F.ceil((end - first) / MICROS_PER_HOUR), F.lit(0)).cast("int")


def jumps(poll: Column) -> Column:
    """What a poll, an array of chunks, does to an HWM: an array of ``lo, hi``.

    For an HWM ``h`` with ``lo <= h < hi`` the poll publishes the hours in ``(h, hi]``; for any
    other it publishes nothing. The estimates part the hours into such stretches.
    """
    times = F.transform(poll, lambda c: F.transform(c["estimated"], lambda at: c["first"] + at * MICROS_PER_HOUR))
    estimates = F.sort_array(F.array_distinct(F.flatten(times)))
    between = F.zip_with(
        F.concat(F.array(F.lit(LONG_MIN)), estimates),
        F.concat(estimates, F.array(F.lit(FAR))),
        lambda lo, end: F.struct(lo.alias("lo"), end.alias("end")),
    )
    # Nothing lies between two estimated hours in a row.
    between = F.filter(between, lambda s: s["lo"] < s["end"] - MICROS_PER_HOUR)

    def last_before(chunk: Column, end: Column) -> Column:
        hours = F.least(chunk["n"], hours_before(chunk["first"], end))
        return F.when(hours > 0, chunk["first"] + (hours - 1) * F.lit(MICROS_PER_HOUR))

    found = F.transform(
        between,
        lambda s: F.struct(
            s["lo"].alias("lo"), F.array_max(F.transform(poll, lambda c: last_before(c, s["end"]))).alias("hi")
        ),
    )
    return F.filter(found, lambda s: s["hi"] > s["lo"])


def folded(polls: Column, start: Column) -> Column:
    """A meter's polls applied in order of their cycles to its HWM: one entry per advance."""

    def step(state: Column, poll: Column) -> Column:
        hit = F.filter(poll["jumps"], lambda j: (j["lo"] <= state["hwm"]) & (state["hwm"] < j["hi"]))
        moved = F.transform(
            hit,
            lambda j: F.struct(
                j["hi"].alias("hwm"),
                F.concat(
                    state["advances"],
                    F.array(
                        F.struct(
                            poll["cycle_id"].alias("cycle_id"), state["hwm"].alias("hwm_before"), j["hi"].alias("hwm_after")
                        )
                    ),
                ).alias("advances"),
            ),
        )
        return F.coalesce(F.get(moved, F.lit(0)), state)

    zero = F.struct(start.alias("hwm"), F.array().cast(NO_ADVANCES).alias("advances"))
    return F.aggregate(F.sort_array(polls), zero, step, lambda state: state["advances"])


def replayed_advances(responses: DataFrame, start: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per meter and cycle that publishes hours, the HWM before and after it.

    ``start`` holds each meter's ``hwm`` before the first of these responses; a meter that it lacks
    starts without one. Copies of a response count once. One small row per response is shuffled to
    its meter, whatever the number of lines, and both groupings below run where it arrives.
    """
    # Both array results are made by the aggregations themselves: as plain columns, the optimiser would
    # copy their expressions into the filters below and evaluate them twice.
    polls = (
        chunks(responses, zone)
        .repartition("meter")
        .groupBy(*CYCLE)
        .agg(jumps(F.collect_set("chunk")).alias("jumps"))
        .where(F.size("jumps") > 0)
    )
    starts = start.select("meter", F.unix_micros("hwm").alias("start"))
    fold = folded(F.collect_list(F.struct("cycle_id", "jumps")), F.coalesce(F.max("start"), F.lit(LONG_MIN)))
    meters = polls.join(starts, "meter", "left").groupBy("meter").agg(fold.alias("advances"))
    found = meters.select("meter", F.explode("advances").alias("a"))
    return found.select(
        "meter",
        "a.cycle_id",
        F.when(F.col("a.hwm_before") != LONG_MIN, F.timestamp_micros("a.hwm_before")).alias("hwm_before"),
        F.timestamp_micros("a.hwm_after").alias("hwm_after"),
    )


def serials(lines: Column) -> Column:
    """The serials of all lines, or just one if they are alike, as within nearly every response."""
    found = lines["serial"]
    return F.when(F.size(F.array_distinct(found)) == 1, F.slice(found, 1, 1)).otherwise(found)


def cut_readings(responses: DataFrame, spans: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One reading per hour of each poll's spans, hours from ``start`` up to but excluding ``end``.

    ``spans`` has ``meter, cycle_id, start, end`` in epoch microseconds; by its other columns, which are
    kept, the spans of a poll may overlap. Each response's lines are cut to these hours before they
    become rows, so an hour that dozens of polls repeat is unfolded once. Where several responses of a
    poll hold an hour, the choice is that of ``cycle_hours``.

    Lines travel to their spans as plain arrays of numbers, whatever the size of the tables: what is
    moved grows with the responses, and no plan for small tables turns into another one for large ones.
    """
    lines = F.col("lines")
    sent = responses.where(is_usable() & guard_keeps(zone)).select(
        *CYCLE,
        F.unix_micros(local_midnight("chunk_start", zone)).alias("first"),
        F.transform(lines["usage"], lambda x: x.try_cast("long")).alias("usage"),
        F.transform(lines["read"], lambda x: x.try_cast("long")).alias("total"),
        estimated_places().alias("estimated"),
        serials(lines).alias("serials"),
    )
    places = {
        "skip": hours_before(F.col("first"), F.col("start")),
        "stop": F.least(F.size("usage"), hours_before(F.col("first"), F.col("end"))),
    }
    cut = sent.join(spans.hint("merge"), CYCLE).withColumns(places).where("stop > skip")
    rows = cut.withColumn("at", F.explode(F.sequence("skip", F.col("stop") - 1)))
    extra = [c for c in spans.columns if c not in (*CYCLE, "start", "end")]
    return one_per_hour(
        rows.select(
            *CYCLE,
            *extra,
            F.timestamp_micros(F.col("first") + F.col("at") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
            F.get("usage", "at").alias("usage"),
            F.get("total", "at").alias("total"),
            F.array_contains("estimated", F.col("at")).alias("is_estimated"),
            F.nullif(F.get("serials", F.when(F.size("serials") == 1, 0).otherwise(F.col("at"))), F.lit("")).alias("serial"),
        ),
        *extra,
    )


def published_spans(advances: DataFrame) -> DataFrame:
    """The hours that each poll publishes, those after ``hwm_before`` up to ``hwm_after``."""
    start = F.coalesce(F.unix_micros("hwm_before") + 1, F.lit(-FAR))
    return advances.select(*CYCLE, start.alias("start"), (F.unix_micros("hwm_after") + 1).alias("end"))


def published_readings(responses: DataFrame, advances: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One reading per hour that a poll publishes."""
    return cut_readings(responses, published_spans(advances), zone)


def newest_spans(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per meter and poll, the spans of hours that no later poll holds; together they cover each hour once.

    A meter's polls are folded from the newest to the oldest on the extent of their chunks alone.
    """
    first = F.unix_micros(local_midnight("chunk_start", zone))
    extent = F.struct(first.alias("lo"), (first + n_lines() * F.lit(MICROS_PER_HOUR)).alias("hi"))
    held = responses.where(is_usable() & guard_keeps(zone)).where(n_lines() > 0).select(*CYCLE, extent.alias("extent"))
    polls = held.repartition("meter").groupBy(*CYCLE).agg(F.collect_set("extent").alias("extents"))

    def span(lo: Column, hi: Column) -> Column:
        return F.struct(lo.alias("lo"), hi.alias("hi"))

    def without(free: Column, extent: Column) -> Column:
        sides = F.transform(
            free,
            lambda f: F.array(
                span(f["lo"], F.least(f["hi"], extent["lo"])), span(F.greatest(f["lo"], extent["hi"]), f["hi"])
            ),
        )
        return F.filter(F.flatten(sides), lambda f: f["lo"] < f["hi"])

    def step(state: Column, poll: Column) -> Column:
        new = F.filter(
            state["free"], lambda f: F.exists(poll["extents"], lambda e: (e["lo"] < f["hi"]) & (f["lo"] < e["hi"]))
        )
        found = F.transform(new, lambda f: F.struct(poll["cycle_id"].alias("cycle_id"), f["lo"].alias("start"), f["hi"].alias("end")))
        return F.struct(
            F.aggregate(poll["extents"], state["free"], without).alias("free"), F.concat(state["spans"], found).alias("spans")
        )

    start = F.struct(
        F.array(span(F.lit(-FAR), F.lit(FAR))).alias("free"),
        F.array().cast("array<struct<cycle_id: bigint, start: bigint, end: bigint>>").alias("spans"),
    )
    newest_first = F.sort_array(F.collect_list(F.struct("cycle_id", "extents")), asc=False)
    spans = polls.groupBy("meter").agg(F.aggregate(newest_first, start, step, lambda s: s["spans"]).alias("spans"))
    return spans.select("meter", F.inline("spans"))
