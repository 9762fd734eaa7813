"""From landed responses to hourly readings: guard, explode by position, one row per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifer.config import CLIPPED_WINDOW_SLACK_HOURS, HOURLY_AVAILABILITY_DAYS, LOCAL_ZONE
from aquifer.functions.timecols import local_date, local_midnight, plus_hours
from aquifer.sources.responses import RESPONSE_KEY, is_usable, n_lines


def horizon(requested_at: Column | str = "requested_at", zone: str = LOCAL_ZONE) -> Column:
    """The oldest local date the supplier still serves hourly, as seen from a poll."""
    return F.date_sub(local_date(requested_at, zone), HOURLY_AVAILABILITY_DAYS - 1)


def expected_lines() -> Column:
    """Minimum line count of a trusted chunk that starts before the horizon."""
    days = F.datediff("chunk_end", "chunk_start") + 1
    return days * 24 - CLIPPED_WINDOW_SLACK_HOURS


def guard_keeps(zone: str = LOCAL_ZONE) -> Column:
    """False for a chunk that starts before the horizon and came back short."""
    return ~((F.col("chunk_start") < horizon("requested_at", zone)) & (n_lines() < expected_lines()))


def clipped_window_guard(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each distinct usable response with its horizon and whether its hours can be trusted."""
    usable = responses.where(is_usable()).select(
        *RESPONSE_KEY,
        n_lines().alias("n_lines"),
        horizon("requested_at", zone).alias("horizon"),
        guard_keeps(zone).alias("kept"),
    )
    return usable.groupBy(*RESPONSE_KEY).agg(
        F.any_value("n_lines").alias("n_lines"),
        F.any_value("horizon").alias("horizon"),
        F.any_value("kept").alias("kept"),
    )


def by_poll(responses: DataFrame) -> DataFrame:
    """Landed rows hash-partitioned by meter and poll cycle, before their lines are exploded.

    Every line claiming an hour of a meter's poll comes from that poll's rows, so the
    grouped picks below run inside these partitions with no further exchange. The shuffle
    moves one compact row per response (its lines as one array) instead of one row per line
    repeating the meter and times, and a hot meter still spreads over its cycles.
    """
    return responses.repartition("meter", "cycle_id")


def line_values() -> list[Column]:
    """What a reading takes from its ``line``: whole litres, the estimate flag and a serial that is not empty."""
    return [
        F.col("line.usage").try_cast("long").alias("usage"),
        F.col("line.read").try_cast("long").alias("total"),
        F.coalesce(F.col("line.is_estimated"), F.lit(False)).alias("is_estimated"),
        F.nullif(F.col("line.serial"), F.lit("")).alias("serial"),
    ]


def exploded(responses: DataFrame, zone: str) -> DataFrame:
    """One row per line of each usable landed row, timestamped by position."""
    lines = responses.select(
        *RESPONSE_KEY,
        "requested_at",
        local_midnight("chunk_start", zone).alias("midnight"),
        F.posexplode("lines").alias("pos", "line"),
    )
    return lines.select(
        *RESPONSE_KEY,
        "requested_at",
        F.col("pos").cast("int").alias("pos"),
        plus_hours("midnight", "pos").alias("hour_start"),
        *line_values(),
        F.col("line.label").alias("label"),
    )


def hourly_readings(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per line of every distinct usable response.

    Line ``pos`` is the hour ``pos`` elapsed hours after local midnight of ``chunk_start``, so
    23- and 25-hour local days still give distinct instants; the label is never parsed.
    """
    rows = exploded(by_poll(responses.where(is_usable())), zone)
    key = [*RESPONSE_KEY, "pos"]
    return rows.groupBy(*key).agg(
        *[F.any_value(c).alias(c) for c in ["hour_start", "usage", "total", "is_estimated", "serial", "label"]]
    )


def _pick() -> Column:
    """The reading chosen among lines claiming one hour: an estimate first, then the larger
    dial, then the larger usage (the serial only breaks exact ties)."""
    return F.max(F.struct("is_estimated", "total", "usage", "serial")).alias("pick")


def _picked(grouped: DataFrame, *extra: str) -> DataFrame:
    return grouped.select(
        "meter",
        "cycle_id",
        "hour_start",
        F.col("pick.usage").alias("usage"),
        F.col("pick.total").alias("total"),
        F.col("pick.is_estimated").alias("is_estimated"),
        F.col("pick.serial").alias("serial"),
        *extra,
    )


def one_per_hour(rows: DataFrame, *extra: str) -> DataFrame:
    """One reading per meter, cycle and hour, and per value of any ``extra`` columns."""
    return _picked(rows.groupBy("meter", "cycle_id", "hour_start", *extra).agg(_pick()), *extra)


def cycle_hours(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One reading per meter, cycle and hour from the responses the guard keeps.

    The rows are co-located by poll first (``by_poll``), so the one shuffle carries the
    compact landed rows and the grouped maximum runs where they land.
    """
    rows = exploded(by_poll(responses.where(is_usable() & guard_keeps(zone))), zone)
    return one_per_hour(rows)


def deduplicated_hours(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """``cycle_hours`` plus ``copies``: how many distinct responses claimed each hour
    (whole repeated responses count once)."""
    rows = exploded(by_poll(responses.where(is_usable() & guard_keeps(zone))), zone)
    grouped = rows.groupBy("meter", "cycle_id", "hour_start").agg(
        _pick(), F.count_distinct("chunk_start").cast("int").alias("copies")
    )
    return _picked(grouped, "copies")
