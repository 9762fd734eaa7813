"""Landing of the supplier's raw JSON documents as typed responses, unreadable ones set aside.

A document is ``{"IsError", "IsDataAvailable", "IsConsumptionAvailable", "Lines": [{"Label", "Usage",
"Read", "IsEstimated", "MeterSerialNumberHis"}]}`` with more fields that nobody reads. Documents are
parsed as variants, so every field keeps the kind that it was sent with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.sources.state import is_json_object
from aquifer.sources.tables import SCHEMAS

# A number in plain decimal notation, white space around it allowed.
DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
NUMBERS = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def _field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def _of_kind(value: Column, name: str, kind: str, target: str) -> Column:
    """A field if it has a kind, else null."""
    field = _field(value, name)
    return F.when(F.schema_of_variant(field) == kind, F.try_variant_get(field, "$", target))


def _number(value: Column, name: str) -> Column:
    """A field that is a number or a string holding one."""
    field = _field(value, name)
    text = F.try_variant_get(field, "$", "string")
    kind = F.schema_of_variant(field)
    return F.when(kind.rlike(NUMBERS), F.try_variant_get(field, "$", "double")).when(
        (kind == "STRING") & text.rlike(DECIMAL), F.regexp_replace(text, r"\s", "").try_cast("double")
    )


def _line(line: Column) -> Column:
    return F.struct(
        _of_kind(line, "Label", "STRING", "string").alias("label"),
        _number(line, "Usage").alias("usage"),
        _number(line, "Read").alias("read"),
        _of_kind(line, "IsEstimated", "BOOLEAN", "boolean").alias("is_estimated"),
        _of_kind(line, "MeterSerialNumberHis", "STRING", "string").alias("serial"),
    )


def typed_documents(raw_responses: DataFrame) -> DataFrame:
    """Every landed document with ``status`` ok or unreadable, its typed fields, and the columns of its request.

    A readable document is one object in standard JSON, its two flags are true or false, and ``Lines``
    is absent, null or an array of objects. A line's field of another kind is null and the line stays.
    ``body`` is kept for unreadable documents only. An object that repeats a field name is unreadable,
    as it does not say which value counts.
    """
    document = F.when(is_json_object("body"), F.try_parse_json("body"))
    parsed = raw_responses.withColumn("document", document)
    lines = _field(F.col("document"), "Lines")
    fields = parsed.select(
        "*",
        _of_kind(F.col("document"), "IsError", "BOOLEAN", "boolean").alias("error"),
        _of_kind(F.col("document"), "IsDataAvailable", "BOOLEAN", "boolean").alias("available"),
        _of_kind(F.col("document"), "IsConsumptionAvailable", "BOOLEAN", "boolean").alias("consumption"),
        F.coalesce(F.schema_of_variant(lines), F.lit("VOID")).alias("kind"),
        F.try_variant_get("document", "$.Lines", "array<variant>").alias("found"),
    )
    objects = F.forall("found", lambda line: F.coalesce(F.schema_of_variant(line).startswith("OBJECT"), F.lit(False)))
    listed = (F.col("kind") == "VOID") | (F.col("kind").startswith("ARRAY") & F.coalesce(objects, F.lit(False)))
    ok = F.col("error").isNotNull() & F.col("available").isNotNull() & listed
    judged = fields.withColumn("ok", ok)
    return judged.select(
        "file_name", "meter", "account", "cycle_id", "requested_at", "chunk_start", "chunk_end", "landed_at",
        F.when(F.col("ok"), "ok").otherwise("unreadable").alias("status"),
        F.when(F.col("ok"), F.col("error")).alias("is_error"),
        F.when(F.col("ok"), F.col("available")).alias("is_data_available"),
        F.when(F.col("ok"), F.col("consumption")).alias("is_consumption_available"),
        F.when(F.col("ok"), F.transform("found", _line)).cast(SCHEMAS["usage_responses"]["lines"].dataType).alias("lines"),
        F.when(~F.col("ok"), F.col("body")).alias("body"),
    )


def land_documents(documents: DataFrame, path: str) -> None:
    """Write typed documents under ``path``: ``usage_responses``, one folder per cycle, and ``quarantine``.

    A cycle's rows meet in one file, or in a few if they are many, so a job for one cycle reads that
    cycle's files only. Landing a cycle again replaces it.
    """
    columns = SCHEMAS["usage_responses"].names
    (
        documents.where("status = 'ok'")
        .select(*columns)
        .hint("rebalance", "cycle_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cycle_id")
        .parquet(f"{path}/usage_responses.parquet")
    )
    documents.where("status != 'ok'").select("file_name", "body").write.mode("overwrite").parquet(f"{path}/quarantine.parquet")


def landed_documents(spark: SparkSession, path: str) -> DataFrame:
    """The readable documents that ``land_documents`` wrote, with the columns of ``usage_responses``."""
    schema = SCHEMAS["usage_responses"]
    return spark.read.schema(schema).parquet(f"{path}/usage_responses.parquet").select(*schema.names)
