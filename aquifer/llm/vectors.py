"""Vectors in packed blocks, so that a search handles matrices instead of single rows.

Shards hold the searched vectors and query blocks the queries. Every query block meets every
shard once, as one unit of work of bounded size; how a unit is searched is up to the operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifer.llm.tables import arrow_schema, written

SHARD_ROWS = 8192
QUERY_ROWS = 1024
SHARD_GROUPS = 256
BLOCKS = "block int, ids binary, vectors binary, notes binary"
FOUND = "query_id long, vec_id long, score double"

# What an operator does with a unit: (shard, queries) to arrays of query ids, vector ids, scores.
Unit = tuple[np.ndarray, np.ndarray, np.ndarray]


FINITE = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"


def usable(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``vec_id, embedding`` of the vectors and of the queries that can be compared.

    Leaves out null vectors and those with null or non-finite components. Vectors of different
    lengths have no distance or product, so both tables keep the length that most of the searched
    vectors have.
    """
    size = F.size("embedding")
    common = vectors.where(FINITE).groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    alike = size == (common.n if common else 0)
    columns = F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    return tuple(table.where(FINITE).where(alike).select(*columns) for table in (vectors, queries))


def matrix(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the row matrix of a packed block."""
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(values, np.float64).reshape(len(ids), -1)


def packed(
    vectors: DataFrame, rows: int, name: str, note: Callable[[np.ndarray], tuple[np.ndarray, bytes]] | None = None
) -> tuple[DataFrame, int]:
    """Blocks of about ``rows`` vectors, numbered from 0, and how many there are.

    ``note`` may put the rows of a block in another order and add bytes that describe it.
    """
    total = max(1, -(-vectors.count() // rows))
    schema = arrow_schema(BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        ids = table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order, notes = note(values) if note else (np.arange(len(ids)), b"")
        block = TaskContext.get().partitionId()
        row = [[block], [ids[order].tobytes()], [np.ascontiguousarray(values[order]).tobytes()], [notes]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, schema)], schema=schema)

    return written(vectors.repartition(total).mapInArrow(pack, BLOCKS), name), total


def units(shards: DataFrame, n_shards: int, queries: DataFrame, first_only: bool = False) -> DataFrame:
    """Query blocks beside shards: each with all of them, or each with one only.

    Shards are dealt into a bounded number of groups, and the queries are copied once for each group,
    not for each shard. The copies are shuffled: the planner knows the size of one copy only, and
    would collect all of them for a broadcast.
    """
    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    if first_only:
        return asked.withColumn("block", F.col("q_block") % n_shards).join(shards, "block")
    groups = min(n_shards, SHARD_GROUPS)
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return asked.join(shards.withColumn("group", F.col("block") % groups).hint("merge"), "group").drop("group")


def searched(pairs: DataFrame, search: Callable[[dict], Unit]) -> DataFrame:
    """Candidates from every unit: ``query_id, vec_id, score``."""
    schema = arrow_schema(FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = search({c: batch.column(c)[k].as_py() for c in batch.schema.names})
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, schema)], schema=schema)

    return pairs.mapInArrow(run, FOUND)


def ranked(found: DataFrame, k: int, best: Column) -> DataFrame:
    """The ``k`` best candidates of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
