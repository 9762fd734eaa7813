"""Tariff in effect per poll cycle, and the money derived from it.

Money is decimal throughout and rounded half up; it becomes a double only in samples.
The fetch log has one row per poll cycle, so it grows with time, not with the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifer.config import DAYS_PER_YEAR

FIGURES = ["clean_rate", "waste_rate", "water_fixed", "waste_fixed"]


def complete_fetches(tariff_fetches: DataFrame) -> DataFrame:
    """Fetches with all four figures, as decimals."""
    t = tariff_fetches.select(
        "cycle_id",
        F.col("clean_water_rate_per_m3").cast("decimal(12,6)").alias("clean_rate"),
        F.col("wastewater_rate_per_m3").cast("decimal(12,6)").alias("waste_rate"),
        F.col("water_fixed_per_year").cast("decimal(12,4)").alias("water_fixed"),
        F.col("wastewater_fixed_per_year").cast("decimal(12,4)").alias("waste_fixed"),
    )
    cond = F.lit(True)
    for c in FIGURES:
        cond = cond & F.col(c).isNotNull()
    return t.where(cond)


def effective_tariff(tariff_fetches: DataFrame, cycles: DataFrame) -> DataFrame:
    """The tariff each cycle prices with: its own complete fetch, else the last one before it.

    ``cycles`` holds the poll cycles to price (a ``cycle_id`` column, repeats allowed). The
    choice depends on the cycle only. Both inputs are one row per poll hour, so the as-of fill
    runs as a single ordered window over that small dimension.
    """
    fetched = complete_fetches(tariff_fetches).select(
        "cycle_id", F.struct(F.col("cycle_id").alias("tariff_cycle_id"), *FIGURES).alias("t")
    )
    wanted = cycles.select("cycle_id").distinct()
    events = wanted.join(fetched, "cycle_id", "full")
    w = Window.orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = events.select(
        "cycle_id",
        F.col("t").isNotNull().alias("own"),
        F.last("t", ignorenulls=True).over(w).alias("t"),
    ).join(wanted, "cycle_id", "left_semi")
    source = F.when(F.col("own"), F.lit("fresh")).when(F.col("t").isNotNull(), F.lit("cached")).otherwise(
        F.lit("none")
    )
    return filled.select(
        "cycle_id",
        F.col("t.tariff_cycle_id").alias("tariff_cycle_id"),
        *[F.col(f"t.{c}").alias(c) for c in FIGURES],
        source.alias("source"),
    )


def tariff_change_corrections(priced: DataFrame, tariff_fetches: DataFrame) -> DataFrame:
    """Published hours whose tariff was not the one in force when the water was used.

    ``priced`` holds published hours with their ``cost`` at the tariff of the publishing cycle, a day
    or more later. The tariff in force at an hour is the last complete one fetched up to that hour,
    or the first of all for earlier hours. Returns the hours whose cost should have been another one.

    Tariffs are looked up once per distinct hour, which grows with time and not with the fleet.
    """
    hour_id = F.date_format("hour_start", "yyyyMMddHH").cast("long")
    hours = priced.where("cost is not null and usage <> 0").withColumn("hour_id", hour_id)
    fetched = complete_fetches(tariff_fetches)
    first = fetched.select("cycle_id", volumetric_rate()).orderBy("cycle_id").first() or (None, None)
    in_force = effective_tariff(tariff_fetches, hours.select(F.col("hour_id").alias("cycle_id"))).select(
        F.col("cycle_id").alias("hour_id"),
        F.coalesce("tariff_cycle_id", F.lit(first[0]).cast("long")).alias("tariff_cycle_id"),
        F.coalesce(volumetric_rate(), F.lit(first[1]).cast("decimal(13,6)")).alias("right_rate"),
    )
    right = hours.join(in_force, "hour_id").withColumn("right_cost", volumetric_cost("usage", "right_rate"))
    return right.where(F.col("right_cost") != F.col("cost")).select(
        "meter",
        "hour_start",
        "cycle_id",
        "tariff_cycle_id",
        "usage",
        "cost",
        "right_cost",
        (F.col("right_cost") - F.col("cost")).cast("decimal(19,6)").alias("difference"),
    )


def volumetric_rate(clean: Column | str = "clean_rate", waste: Column | str = "waste_rate") -> Column:
    """Clean plus waste water rate per cubic metre, exact."""
    c = F.col(clean) if isinstance(clean, str) else clean
    w = F.col(waste) if isinstance(waste, str) else waste
    return (c + w).cast("decimal(13,6)")


def volumetric_cost(usage: Column | str, rate: Column | str = "rate_per_m3") -> Column:
    """Litres / 1000 x rate, computed exactly and rounded half up to 6 places."""
    u = F.col(usage) if isinstance(usage, str) else usage
    r = F.col(rate) if isinstance(rate, str) else rate
    exact = u.cast("decimal(20,0)") * r * F.lit(0.001).cast("decimal(3,3)")
    return F.round(exact, 6).try_cast("decimal(18,6)")


def per_day(fixed: Column | str) -> Column:
    """An annual standing charge spread over 365 days, rounded half up to 4 places."""
    f = F.col(fixed) if isinstance(fixed, str) else fixed
    return F.round(f / F.lit(DAYS_PER_YEAR), 4).cast("decimal(12,4)")


def daily_charges(effective: DataFrame) -> DataFrame:
    """Per cycle with a tariff: combined rate per m3 and both standing charges per day."""
    return effective.where(F.col("source") != "none").select(
        "cycle_id",
        volumetric_rate().alias("rate_per_m3"),
        per_day("water_fixed").alias("water_per_day"),
        per_day("waste_fixed").alias("waste_per_day"),
    )


def tariff_change_log(effective: DataFrame) -> DataFrame:
    """Cycles where the tariff in effect changed, with the combined rate before and after."""
    priced = effective.where(F.col("source") != "none")
    w = Window.orderBy("cycle_id")
    prev = priced.select(
        "cycle_id",
        F.struct(*FIGURES).alias("figures"),
        F.lag(F.struct(*FIGURES)).over(w).alias("prev"),
    )
    changed = prev.where(F.col("prev").isNull() | (F.col("prev") != F.col("figures")))
    return changed.select(
        "cycle_id",
        F.when(F.col("prev").isNotNull(), volumetric_rate("prev.clean_rate", "prev.waste_rate")).alias("old_rate"),
        volumetric_rate("figures.clean_rate", "figures.waste_rate").alias("new_rate"),
    )
