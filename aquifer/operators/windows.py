"""What a poll at a given moment must request: local date windows and their chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifer.config import HOURLY_AVAILABILITY_DAYS, LOCAL_ZONE
from aquifer.functions.timecols import MICROS_PER_HOUR, local_date, local_midnight


def fetch_windows(meters: DataFrame, progress: DataFrame, now: Column, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per meter, the inclusive local date window to request at ``now`` and whether history was lost.

    Without an HWM the window reaches ``backfill_days`` back, never past the 7-day horizon;
    with one it restarts on the HWM's local date, clamped to the horizon (a gap when clamped).
    """
    today = local_date(now, zone)
    horizon = F.date_sub(today, HOURLY_AVAILABILITY_DAYS - 1)
    rows = meters.select("meter", "backfill_days").join(progress.select("meter", "hwm"), "meter", "left")
    hwm_day = local_date("hwm", zone)
    backfill_start = F.date_sub(today, F.col("backfill_days") - 1)
    start = F.when(F.col("hwm").isNull(), F.greatest(backfill_start, horizon)).otherwise(F.greatest(hwm_day, horizon))
    gap = F.when(F.col("hwm").isNull(), F.lit(False)).otherwise(hwm_day < horizon)
    return rows.select(
        "meter",
        start.alias("window_start"),
        today.alias("window_end"),
        horizon.alias("horizon"),
        gap.alias("gap"),
        "hwm",
    )


def date_chunks(windows: DataFrame, meters: DataFrame) -> DataFrame:
    """Adjacent request chunks of ``max(1, chunk_days)`` days covering each window."""
    sized = windows.join(meters.select("meter", "chunk_days"), "meter").select(
        "meter", "window_start", "window_end", F.greatest(F.col("chunk_days"), F.lit(1)).alias("n")
    )
    count = F.floor(F.datediff("window_end", "window_start") / F.col("n")).cast("int")
    steps = F.when(F.col("window_start") <= F.col("window_end"), F.sequence(F.lit(0), count))
    chunks = sized.select("meter", "window_end", "window_start", "n", F.posexplode(steps).alias("chunk_no", "k"))
    first = F.date_add("window_start", F.col("k") * F.col("n"))
    return chunks.select(
        "meter",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        first.alias("chunk_start"),
        F.least(F.date_add(first, F.col("n") - 1), F.col("window_end")).alias("chunk_end"),
    )


def unrecoverable_gaps(windows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Meters whose HWM predates the horizon, and the hourly readings that can no longer be fetched."""
    gaps = windows.where(F.col("gap"))
    elapsed = F.floor(
        (F.unix_micros(local_midnight("window_start", zone)) - F.unix_micros("hwm")) / F.lit(MICROS_PER_HOUR)
    )
    return gaps.select(
        "meter",
        "hwm",
        F.col("window_start").alias("resume_date"),
        F.greatest(elapsed - 1, F.lit(0)).cast("long").alias("lost_hours"),
    )
