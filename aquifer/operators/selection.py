"""Which hours a cycle publishes: strictly after the high-water mark, up to the first estimate.

Within one poll cycle a meter publishes its hours in time order, stopping at the first
estimated hour: final hours behind an estimate are held back until a later poll finalises
it. A missing hour does not stop the prefix. An hour at or before the high-water mark (HWM)
was already published and is ignored, even when the supplier revised it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CYCLE = ["meter", "cycle_id"]

# Stands for "no HWM" and for "before every hour" in epoch microseconds.
LONG_MIN = -(2**63)


def after_high_water_mark(hours: DataFrame, progress: DataFrame) -> DataFrame:
    """Readings strictly after their meter's HWM, or all of them for a meter without one.

    Estimates are kept; one at or before the HWM is dropped and so never blocks later hours.
    """
    marks = progress.select("meter", F.col("hwm").alias("_hwm"))
    kept = hours.join(marks, "meter", "left").where(
        F.col("_hwm").isNull() | (F.col("hour_start") > F.col("_hwm"))
    )
    return kept.select(*hours.columns)


def final_prefix(hours: DataFrame) -> DataFrame:
    """Per meter and cycle, the readings before the first estimated hour.

    ``held`` counts the final hours after that estimate, the same on every row of the group.
    The first estimate is a grouped minimum over the window partition, so the prefix needs
    no running state.
    """
    group = Window.partitionBy(*CYCLE)
    with_first = hours.withColumn(
        "first_estimate", F.min(F.when(F.col("is_estimated"), F.col("hour_start"))).over(group)
    )
    after_first = ~F.col("is_estimated") & (F.col("hour_start") > F.col("first_estimate"))
    with_held = with_first.withColumn("held", F.count_if(after_first).over(group))
    kept = with_held.where(
        F.col("first_estimate").isNull() | (F.col("hour_start") < F.col("first_estimate"))
    )
    return kept.drop("first_estimate")


def select_new_final(hours: DataFrame, progress: DataFrame) -> DataFrame:
    """A cycle's publishable hours: after the HWM, then up to the first remaining estimate."""
    return final_prefix(after_high_water_mark(hours, progress)).drop("held")
