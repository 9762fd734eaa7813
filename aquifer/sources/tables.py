"""Explicit schemas and readers for the landed tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("usage", T.DoubleType()),
        T.StructField("read", T.DoubleType()),
        T.StructField("is_estimated", T.BooleanType()),
        T.StructField("serial", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "meters": T.StructType(
        [
            T.StructField("meter", T.StringType()),
            T.StructField("account", T.StringType()),
            T.StructField("tenant", T.StringType()),
            T.StructField("extra_labels", T.StringType()),
            T.StructField("backfill_days", T.IntegerType()),
            T.StructField("chunk_days", T.IntegerType()),
            T.StructField("installed_at", T.TimestampType()),
        ]
    ),
    "usage_responses": T.StructType(
        [
            T.StructField("meter", T.StringType()),
            T.StructField("account", T.StringType()),
            T.StructField("cycle_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("chunk_start", T.DateType()),
            T.StructField("chunk_end", T.DateType()),
            T.StructField("is_error", T.BooleanType()),
            T.StructField("is_data_available", T.BooleanType()),
            T.StructField("is_consumption_available", T.BooleanType()),
            T.StructField("lines", T.ArrayType(LINE)),
            T.StructField("landed_at", T.TimestampType()),
        ]
    ),
    "tariff_fetches": T.StructType(
        [
            T.StructField("cycle_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("clean_water_rate_per_m3", T.DoubleType()),
            T.StructField("wastewater_rate_per_m3", T.DoubleType()),
            T.StructField("water_fixed_per_year", T.DoubleType()),
            T.StructField("wastewater_fixed_per_year", T.DoubleType()),
        ]
    ),
    "account_fetches": T.StructType(
        [
            T.StructField("account", T.StringType()),
            T.StructField("cycle_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("current_balance", T.DoubleType()),
            T.StructField("payment_due_amount", T.DoubleType()),
        ]
    ),
    "state_files": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("modified_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "raw_responses": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("meter", T.StringType()),
            T.StructField("account", T.StringType()),
            T.StructField("cycle_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("chunk_start", T.DateType()),
            T.StructField("chunk_end", T.DateType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "cycle_log": T.StructType(
        [
            T.StructField("meter", T.StringType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("cycle_id", T.LongType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("ended_at", T.TimestampType()),
            T.StructField("ok", T.BooleanType()),
            T.StructField("samples_pushed", T.LongType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Landed:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
