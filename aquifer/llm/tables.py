"""Reading the corpus tables and keeping intermediate tables of a job."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifer.session import ship_package, work_root

# Rows per batch handed to Python: a batch of whole texts stays within tens of megabytes.
BATCH_ROWS = 500


def prepare(spark: SparkSession) -> None:
    """Ship the package to the Python workers and bound the batches they receive."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new path for one intermediate table in the session's shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: a lost executor repeats only what follows the table.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL column list, for the batches that a map function returns."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_of_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def release_memory() -> None:
    """Give freed memory back to the system, at the end of a Python task.

    Python workers serve many tasks. Without this they keep what the largest of them needed, until an
    executor with several workers runs out of memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` for a map over batches, followed by ``release_memory``."""

    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        release_memory()

    return run
