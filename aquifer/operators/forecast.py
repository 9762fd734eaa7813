"""Expected usage for the hours whose final values are still to come.

Use follows the clock of the people in the house, so an hour is expected to be like the same local
hour of the days before it, also across a change of the clocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifer.config import LOCAL_ZONE

HOUR_S = 3600
# Days that an expectation rests on, hours that a meter must have published before it gets one, and
# hours that are forecast beyond the last published one.
PATTERN_DAYS = 14
LEAST_HOURS = 72
AHEAD_HOURS = 48


def usage_forecast(published: DataFrame, holdout: int = 24, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per meter and hour after its cut, the litres expected and, where published, the actual litres.

    A meter's cut lies ``holdout`` hours before its last hour with a usage; nothing after it has any
    influence on a forecast, so the actual values show how good the forecasts are. With 0 the forecast
    starts where the published hours end. The forecast is the median of the same local hour over the
    last 14 days before the cut, or of all hours of these days where that local hour has no value.
    Meters with fewer than 72 hours up to their cut get none.

    The hours are shuffled once, by meter; from there on a meter is a map of 24 medians.
    """
    seconds = F.unix_seconds("hour_start")
    known = published.where(F.col("usage").isNotNull() & F.col("hour_start").isNotNull())
    last = F.max(seconds).over(Window.partitionBy("meter"))
    placed = known.select("meter", "hour_start", "usage", (last - holdout * HOUR_S).alias("cut")).select(
        "meter",
        "cut",
        ((seconds - F.col("cut")) / HOUR_S).cast("int").alias("ahead"),
        F.hour(F.from_utc_timestamp("hour_start", zone)).alias("local_hour"),
        "usage",
    )
    past, recent = F.col("ahead") <= 0, F.col("ahead").between(1 - 24 * PATTERN_DAYS, 0)
    by_hour = placed.groupBy("meter", "cut", "local_hour").agg(
        F.count_if(past).alias("n"),
        F.median(F.when(recent, F.col("usage"))).alias("typical"),
        F.collect_list(F.when(~past, F.struct("ahead", "usage"))).alias("later"),
    )
    hours = F.collect_list(F.when(F.col("typical").isNotNull(), F.struct("local_hour", "typical")))
    meters = by_hour.groupBy("meter", "cut").agg(
        F.sum("n").alias("n"),
        F.map_from_entries(hours).alias("typical"),
        F.median("typical").alias("any_hour"),
        F.map_from_entries(F.flatten(F.collect_list("later"))).alias("later"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(holdout + AHEAD_HOURS))).alias("ahead")
    wanted = meters.where(F.col("n") >= LEAST_HOURS).select("*", ahead)
    wanted = wanted.withColumn("hour_start", F.timestamp_seconds(F.col("cut") + F.col("ahead") * HOUR_S))
    local_hour = F.hour(F.from_utc_timestamp("hour_start", zone))
    expected = F.coalesce(F.try_element_at("typical", local_hour), "any_hour", F.lit(0.0))
    return wanted.select(
        "meter",
        "hour_start",
        F.greatest(expected, F.lit(0.0)).alias("forecast"),
        F.try_element_at("later", F.col("ahead")).alias("actual"),
    )
