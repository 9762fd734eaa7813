"""Saved collector state documents: per-meter progress and the cached tariff.

Bodies are JSON text of the form
``{"meters": {METER: {"last_pushed_hour", "last_new_data_push_unixtime",
"last_pushed_reading_litres"}}, "tariff": {four figures, "cached_at"}}``; every field is
optional. Each level is parsed separately, so one bad entry or a bad tariff never hides the
rest of a document, and one bad document never stops the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer.functions.timecols import epoch_seconds_instant, iso_instant

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
METERS_DOC = T.StructType([T.StructField("meters", TEXT_MAP)])
TARIFF_DOC = T.StructType([T.StructField("tariff", TEXT_MAP)])

# Names of the four tariff figures in a state document, in the order clean rate, waste rate,
# water standing charge per year, wastewater standing charge per year.
TARIFF_FIELDS = [
    "clean_water_rate_per_m3",
    "wastewater_rate_per_m3",
    "water_fixed_per_year",
    "wastewater_fixed_per_year",
]
RATE_TYPE = "decimal(12,6)"
FIXED_TYPE = "decimal(12,4)"

# Reject the quotes and numbers that Spark accepts beyond the standard.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def current_documents(state_files: DataFrame) -> DataFrame:
    """Current documents only; ``.json.bak`` copies are stale leftovers of moved collectors."""
    return state_files.where(F.col("file_name").endswith(".json"))


def is_json_object(body: str = "body"):
    """Whether the whole text is one object in standard JSON, with white space around it at most.

    The parser ignores what follows a value. So the text must also be the only element of an array
    and leave the object that it is put into intact.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    outer = F.concat(F.lit('{"body":'), F.col(body), F.lit(',"end":1}'))
    parsed = F.from_json(outer, "body map<string,string>, end int", STANDARD_JSON)
    return F.coalesce(alone & parsed["body"].isNotNull() & (parsed["end"] == 1), F.lit(False))


def quarantined_documents(state_files: DataFrame) -> DataFrame:
    """Current documents whose body is not a JSON object, by file name."""
    return current_documents(state_files).where(~is_json_object()).select(
        "file_name", "modified_at", F.lit("not_a_json_object").alias("reason")
    )


def progress_entries(state_files: DataFrame) -> DataFrame:
    """One row per meter entry of each current, parsable document."""
    docs = current_documents(state_files).where(is_json_object())
    entries = docs.select(
        "file_name", "modified_at", F.explode(F.from_json("body", METERS_DOC)["meters"]).alias("meter", "entry")
    )
    return entries.select(
        "meter", "file_name", "modified_at", F.from_json("entry", TEXT_MAP).alias("fields")
    )


def progress_scan(state_files: DataFrame, meters: DataFrame) -> DataFrame:
    """Each meter's high-water mark, last push time and last dial from the state documents.

    When several documents hold a meter, the latest ``modified_at`` wins, ties to the greater
    file name. A time that is not ISO-8601 gives a null HWM and status ``bad_time``, and the
    meter is resumed as new.
    """
    entries = progress_entries(state_files)
    latest = entries.groupBy("meter").agg(
        F.max_by("fields", F.struct("modified_at", "file_name")).alias("fields")
    )
    raw_hour = F.col("fields")["last_pushed_hour"]
    parsed = latest.select(
        "meter",
        F.lit(True).alias("has_entry"),
        raw_hour.alias("raw_hour"),
        iso_instant(raw_hour).alias("hwm"),
        epoch_seconds_instant(F.col("fields")["last_new_data_push_unixtime"].try_cast("double")).alias(
            "last_push_at"
        ),
        F.col("fields")["last_pushed_reading_litres"].try_cast("double").alias("last_total"),
    )
    joined = meters.select("meter").join(parsed, "meter", "left")
    status = (
        F.when(F.col("has_entry").isNull(), F.lit("no_entry"))
        .when(F.col("raw_hour").isNotNull() & F.col("hwm").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("meter", "hwm", "last_push_at", "last_total", status.alias("status"))


def _figure(text, dtype: str):
    return F.trim(text).try_cast(dtype)


def tariff_scan(state_files: DataFrame) -> DataFrame:
    """The cached tariff of each current document holding a tariff object.

    A figure counts when it is a number or a numeric string; unless all four count, all four
    are null and the tariff is incomplete.
    """
    docs = current_documents(state_files).where(is_json_object())
    tariffs = docs.select("file_name", F.from_json("body", TARIFF_DOC)["tariff"].alias("t")).where(
        F.col("t").isNotNull()
    )
    figures = tariffs.select(
        "file_name",
        _figure(F.col("t")[TARIFF_FIELDS[0]], RATE_TYPE).alias("clean_rate"),
        _figure(F.col("t")[TARIFF_FIELDS[1]], RATE_TYPE).alias("waste_rate"),
        _figure(F.col("t")[TARIFF_FIELDS[2]], FIXED_TYPE).alias("water_fixed"),
        _figure(F.col("t")[TARIFF_FIELDS[3]], FIXED_TYPE).alias("waste_fixed"),
        iso_instant(F.col("t")["cached_at"]).alias("cached_at"),
    )
    names = ["clean_rate", "waste_rate", "water_fixed", "waste_fixed"]
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return figures.select(
        "file_name",
        *[F.when(complete, F.col(n)).alias(n) for n in names],
        "cached_at",
        complete.alias("complete"),
    )
