"""Exact search for the largest inner products with one KD-tree per shard of vectors.

A tree halves its vectors at the median of their widest component and keeps a tight box around
each part. A query visits boxes best first, by the largest product that a vector inside could
give, and stops when that falls below its k-th score. A first search in one shard gives every
query a k-th score to start from in all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.tables import arrow_schema, prepare, read_table, written
from aquifer.llm.vectors import BLOCKS, QUERY_ROWS, SHARD_ROWS, Unit, matrix, packed, ranked, searched, units, usable

K = 10
QUERY_SHARE = 100
# Components are compared as whole numbers of this fraction.
SCALE = 1024
LEAF_ROWS = 256


def whole(values: np.ndarray) -> np.ndarray:
    """Components as floor(1024 x), exact as doubles."""
    return np.floor(values * SCALE)


def grown(values: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The tree over a block: its rows in leaf order, and per node its first and last row.

    Nodes are numbered like a heap: the children of node i are 2i + 1 and 2i + 2.
    """
    order = np.arange(len(values))
    spans = {0: (0, len(values))}
    todo = [0]
    while todo:
        node = todo.pop()
        start, end = spans[node]
        rows = order[start:end]
        if end - start <= LEAF_ROWS:
            continue
        widest = int(np.argmax(np.ptp(values[rows], axis=0)))
        middle = (end - start) // 2
        order[start:end] = rows[np.argpartition(values[rows, widest], middle)]
        for child, span in ((2 * node + 1, (start, start + middle)), (2 * node + 2, (start + middle, end))):
            spans[child] = span
            todo.append(child)
    table = np.asarray([(node, *span) for node, span in spans.items()], dtype=np.int64)
    return order, table.tobytes()


class Tree:
    """A shard's vectors with the boxes of its nodes."""

    def __init__(self, ids: bytes, vectors: bytes, notes: bytes):
        self.ids, values = matrix(ids, vectors)
        self.values = whole(values)
        spans = np.frombuffer(notes, np.int64).reshape(-1, 3)
        self.spans = {int(node): (int(start), int(end)) for node, start, end in spans}
        self.place = {node: k for k, node in enumerate(self.spans)}
        self.low = np.asarray([self.values[s:e].min(0) for s, e in self.spans.values()])
        self.high = np.asarray([self.values[s:e].max(0) for s, e in self.spans.values()])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that any vector in each node's box could have, per query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, query: np.ndarray, own: int, bounds: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors with at least ``floor``, visiting boxes best first."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            if 2 * node + 1 in self.spans:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-bounds[self.place[child]], child))
                continue
            start, end = self.spans[node]
            found = self.values[start:end] @ query
            good = np.flatnonzero((found >= floor) & (self.ids[start:end] != own))
            if not len(good):
                continue
            ids, scores = np.concatenate([ids, self.ids[start:end][good]]), np.concatenate([scores, found[good]])
            if len(ids) > k:
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
            if len(ids) == k:
                floor = max(floor, scores.min())
        return ids, scores


def in_unit(unit: dict, k: int = K) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query of a unit with its best vectors in the unit's shard."""
    tree = Tree(unit["ids"], unit["vectors"], unit["notes"])
    asked, values = matrix(unit["q_ids"], unit["q_vectors"])
    values = whole(values)
    floors = np.frombuffer(unit["q_notes"], np.float64) if unit["q_notes"] else np.full(len(asked), -np.inf)
    for own, query, bounds, floor in zip(asked.tolist(), values, tree.bounds(values), floors.tolist()):
        yield own, *tree.best(query, own, bounds, floor, k)


def with_floors(pairs: DataFrame) -> DataFrame:
    """Query blocks noting each query's k-th score in the one shard beside them."""
    schema = arrow_schema(BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.to_pylist():
                floors = [s.min() if len(s) == K else -np.inf for _, _, s in in_unit(unit)]
                row = [unit["q_block"]], [unit["q_ids"]], [unit["q_vectors"]], [np.asarray(floors).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, schema)], schema=schema)

    return pairs.mapInArrow(run, BLOCKS)


def largest_products(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The 10 vectors with the largest inner product for each query, both as ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``; all candidates if there are fewer, none for an
    empty table. Products are of whole numbers floor(1024 x) and exact while they stay below
    2^53. Ties go to the smaller vec_id; rows with the query's own id are no candidates. Vectors
    with null or non-finite components take no part.
    """
    prepare(vectors.sparkSession)
    vectors, queries = usable(vectors, queries)
    shards, total = packed(vectors, SHARD_ROWS, "trees", grown)
    blocks, _ = packed(queries, QUERY_ROWS, "queries")
    blocks = written(with_floors(units(shards, total, blocks, first_only=True)), "floors")

    def search(unit: dict) -> Unit:
        found = [(np.full(len(ids), own), ids, scores) for own, ids, scores in in_unit(unit)]
        return tuple(np.concatenate(c) for c in zip(*found))

    best = ranked(searched(units(shards, total, blocks), search), K, F.desc("score"))
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The largest inner products for every hundredth vector, against all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))
