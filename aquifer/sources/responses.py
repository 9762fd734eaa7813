"""Landed supplier responses: one row per meter, poll and date chunk, possibly landed twice.

Whole copies of a response share ``(meter, cycle_id, chunk_start)``. Every operator here
collapses copies with a grouped aggregate keyed on those columns, so the partial aggregate
merges copies map-side before the shuffle and no lines array travels twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_KEY = ["meter", "cycle_id", "chunk_start"]


def n_lines() -> Column:
    """Number of lines of a response; a null array counts as none.

    Counts one small field of each line rather than the lines themselves, so a job that
    only needs the count reads that one nested leaf of the largest column, not all of it.
    """
    return F.coalesce(F.array_size(F.col("lines.is_estimated")), F.lit(0)).cast("int")


def reject_reason() -> Column:
    """Why a response cannot be used, or null when it can."""
    return (
        F.when(F.col("is_error"), F.lit("error"))
        .when(~F.col("is_data_available"), F.lit("no_data"))
        .when(n_lines() == 0, F.lit("no_lines"))
    )


def is_usable() -> Column:
    """Row-level form of ``valid_responses``: not an error, data available, some lines."""
    return reject_reason().isNull()


def usage_response_scan(responses: DataFrame) -> DataFrame:
    """One row per distinct response with its copy count and first landing time.

    ``lines`` is carried in order, for writing the distinct responses as a table.
    """
    return responses.groupBy(*RESPONSE_KEY).agg(
        F.any_value("chunk_end").alias("chunk_end"),
        F.any_value("requested_at").alias("requested_at"),
        F.any_value("is_error").alias("is_error"),
        F.any_value("is_data_available").alias("is_data_available"),
        F.max(n_lines()).alias("n_lines"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.any_value("account").alias("account"),
        F.any_value("lines").alias("lines"),
    )


SCAN_COLUMNS = [
    "meter",
    "cycle_id",
    "chunk_start",
    "chunk_end",
    "requested_at",
    "is_error",
    "is_data_available",
    "n_lines",
    "copies",
    "first_landed_at",
]


def write_distinct_responses(scan: DataFrame, path: str) -> None:
    """Write the distinct responses, rows ordered by cycle within each file, so the row-group
    statistics let a later cycle-scoped read skip most of the table."""
    scan.sortWithinPartitions("cycle_id", "meter", "chunk_start").write.mode("overwrite").parquet(path)


def valid_responses(responses: DataFrame) -> DataFrame:
    """Every distinct response classified as usable or rejected, with the reason."""
    reasons = responses.select(*RESPONSE_KEY, reject_reason().alias("reason"))
    return (
        reasons.groupBy(*RESPONSE_KEY)
        .agg(F.any_value("reason", ignoreNulls=True).alias("reason"))
        .select(*RESPONSE_KEY, F.col("reason").isNull().alias("valid"), "reason")
    )


def late_landing_audit(responses: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Distinct responses that first landed more than ``late_minutes`` after their poll."""
    from aquifer.functions.timecols import whole_seconds

    firsts = responses.groupBy(*RESPONSE_KEY).agg(
        F.any_value("requested_at").alias("requested_at"),
        F.min("landed_at").alias("first_landed_at"),
    )
    late = F.unix_micros("first_landed_at") - F.unix_micros("requested_at") > late_minutes * 60_000_000
    return firsts.where(late).select(
        *RESPONSE_KEY,
        "requested_at",
        "first_landed_at",
        whole_seconds("requested_at", "first_landed_at").alias("delay_s"),
    )


def delivery_quality_by_account(responses: DataFrame) -> DataFrame:
    """Per billing account: landed rows, distinct responses, extra copies and rejects by reason.

    A hot account can hold a large share of all responses, so the work is two grouped
    aggregates with map-side partials, first per response, then per account.
    """
    per_response = responses.groupBy("account", *RESPONSE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.any_value(reject_reason(), ignoreNulls=True).alias("reason"),
    )
    return per_response.groupBy("account").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("responses"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
        F.count_if(F.col("reason") == "error").alias("errors"),
        F.count_if(F.col("reason") == "no_data").alias("no_data"),
        F.count_if(F.col("reason") == "no_lines").alias("no_lines"),
        F.count_distinct("meter").alias("meters"),
    )


def missed_polls(responses: DataFrame) -> DataFrame:
    """Hourly polls each meter should have made between its first and last, with nothing landed."""
    from aquifer.functions.timecols import cycle_hour, hour_cycle

    polls = responses.select("meter", "cycle_id").distinct()
    span = polls.groupBy("meter").agg(
        cycle_hour(F.min("cycle_id")).alias("first_hour"), cycle_hour(F.max("cycle_id")).alias("last_hour")
    )
    expected = span.select(
        "meter", F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    ).select("meter", hour_cycle("hour").alias("cycle_id"))
    return expected.join(polls, ["meter", "cycle_id"], "left_anti")
