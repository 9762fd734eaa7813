"""Per-meter label sets and an audit of the raw label text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifer.functions.labels import ACCOUNT_KEY, METER_KEY, NAME_KEY, base_labels, stripped, trimmed_entries


def label_maps(meters: DataFrame) -> DataFrame:
    """One row per meter with its base label map (``meter``, ``labels``)."""
    return meters.select("meter", base_labels("meter", "account", "extra_labels").alias("labels"))


def series_labels(meters: DataFrame) -> DataFrame:
    """One row per meter and label key with its value."""
    return label_maps(meters).select("meter", F.explode("labels").alias("label", "value"))


def label_override_audit(meters: DataFrame) -> DataFrame:
    """Meters whose extra labels are malformed, repeat a key or override reserved labels.

    ``count`` is how many entries show the issue; for a repeated key, every entry whose key
    occurs more than once counts.
    """
    entries = meters.select("meter", F.explode(trimmed_entries("extra_labels")).alias("entry"))
    has_eq = F.instr("entry", "=") > 0
    keyed = entries.select(
        "meter",
        has_eq.alias("well_formed"),
        F.when(has_eq, stripped(F.substring_index("entry", "=", 1))).alias("key"),
    )
    per_key = Window.partitionBy("meter", "key")
    flagged = keyed.withColumn("key_count", F.when(F.col("well_formed"), F.count(F.lit(1)).over(per_key)))
    issue = F.explode(
        F.array_compact(
            F.array(
                F.when(~F.col("well_formed"), F.lit("malformed")),
                F.when(F.col("key_count") > 1, F.lit("repeated_key")),
                F.when(F.col("key") == METER_KEY, F.lit("overrides_meter")),
                F.when(F.col("key") == ACCOUNT_KEY, F.lit("overrides_account")),
                F.when(F.col("key") == NAME_KEY, F.lit("reserved_name")),
            )
        )
    )
    issues = flagged.select("meter", issue.alias("issue"))
    return issues.groupBy("meter", "issue").agg(F.count(F.lit(1)).cast("int").alias("count"))
