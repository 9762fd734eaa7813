"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is split into parts of equal size that cut few
of its edges. A small neural network then learns to tell from a vector which parts its neighbours
lie in. Every vector is stored under its most probable part; a query looks into its several most
probable ones and ranks what it finds there by the true distance.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.tables import arrow_schema, prepare, read_table, written
from aquifer.llm.vectors import QUERY_ROWS, SHARD_ROWS, Unit, matrix, packed, ranked, searched, units, usable

K = 10
QUERY_SHARE = 100

# The parts and the network are learned from so many vectors at most.
SAMPLE_ROWS = 8000
PARTS = 16
HIDDEN = 128
EPOCHS = 30
# A query visits as many parts as reach this recall on held-out vectors of the sample.
AIMED_RECALL = 0.96


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


def neighbours(queries: np.ndarray, values: np.ndarray, k: int, own: bool) -> np.ndarray:
    """Rows of the k nearest values per query; ``own``: the queries are the values themselves."""
    found = []
    for start in range(0, len(queries), 1000):
        away = squared_distances(queries[start : start + 1000], values)
        if own:
            away[np.arange(len(away)), start + np.arange(len(away))] = np.inf
        found.append(np.argpartition(away, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, values: np.ndarray, parts: int) -> np.ndarray:
    """Split a neighbour graph into parts of equal size, moving vertices to where their neighbours are."""
    n = len(graph)
    capacity = -(-n // parts)
    # Start from halving at the median of the direction of greatest spread.
    groups = [np.arange(n)]
    while len(groups) < parts:
        halves = []
        for rows in groups:
            centred = values[rows] - values[rows].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = rows[np.argsort(centred @ direction, kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    part = np.empty(n, dtype=np.int64)
    for k, rows in enumerate(groups):
        part[rows] = k
    for _ in range(15):
        votes = np.zeros((n, parts))
        for column in graph.T:
            votes[np.arange(n), part[column]] += 1
            np.add.at(votes, (column, part), 1)
        votes[np.arange(n), part] += 0.5
        free, new = np.full(parts, capacity), np.full(n, -1)
        ordered = np.argsort(-votes, axis=1, kind="stable")
        gain = np.sort(votes, axis=1)
        for vertex in np.argsort(gain[:, -2] - gain[:, -1], kind="stable"):
            for choice in ordered[vertex]:
                if free[choice]:
                    new[vertex], free[choice] = choice, free[choice] - 1
                    break
        if (new == part).all():
            break
        part = new
    return part


class Router:
    """The network that gives the probability of each part for a vector."""

    def __init__(self, weights: list[np.ndarray], probes: int):
        self.weights, self.probes, self.parts = weights, probes, len(weights[-1])

    def scores(self, values: np.ndarray) -> np.ndarray:
        middle, spread, first, first_bias, second, second_bias = self.weights
        return np.maximum((values - middle) / spread @ first + first_bias, 0) @ second + second_bias

    def home(self, values: np.ndarray) -> np.ndarray:
        return self.scores(values).argmax(1)

    def visits(self, values: np.ndarray, probes: int | None = None) -> np.ndarray:
        """The parts that each query looks into, most probable first."""
        return np.argsort(-self.scores(values), axis=1, kind="stable")[:, : probes or self.probes]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, *self.weights, probes=self.probes)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Router:
        found = np.load(io.BytesIO(data))
        return Router([found[f"arr_{k}"] for k in range(6)], int(found["probes"]))


def learned(values: np.ndarray) -> Router:
    """Learn the parts and the router from sample vectors."""
    draw = np.random.default_rng(0)
    width = values.shape[1]
    if len(values) < 40 * PARTS:
        # Too few to learn from: one part holds everything.
        zeros = [np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]
        return Router(zeros, 1)
    values = values[draw.permutation(len(values))]
    held_out, values = np.split(values, [len(values) // 10])
    graph = neighbours(values, values, K, own=True)
    part = balanced_parts(graph, values, PARTS)
    goals = np.zeros((len(values), PARTS))
    for column in graph.T:
        goals[np.arange(len(values)), part[column]] += 1 / (2 * K)
    goals[np.arange(len(values)), part] += 0.5
    middle, spread = values.mean(0), np.maximum(values.std(0), 1e-9)
    inputs = (values - middle) / spread
    weights = [
        draw.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN),
        draw.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, PARTS)), np.zeros(PARTS),
    ]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(draw.permutation(len(inputs)), max(1, len(inputs) // 256)):
            x, step = inputs[rows], step + 1
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            out = hidden @ weights[2] + weights[3]
            chance = np.exp(out - out.max(1, keepdims=True))
            slope = (chance / chance.sum(1, keepdims=True) - goals[rows]) / len(rows)
            back = slope @ weights[2].T * (hidden > 0)
            for k, gradient in enumerate((x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(0))):
                gradient = gradient + 1e-4 * weights[k]
                means[k] = 0.9 * means[k] + 0.1 * gradient
                squares[k] = 0.999 * squares[k] + 0.001 * gradient**2
                rate = 0.003 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                weights[k] -= rate * means[k] / (squares[k] ** 0.5 + 1e-9)
    router = Router([middle, spread, *weights], PARTS)
    true = router.home(values)[neighbours(held_out, values, K, own=False)]
    visits = router.visits(held_out)
    reached = [(true[:, :, None] == visits[:, None, :m]).any(2).mean() for m in range(1, PARTS + 1)]
    router.probes = 1 + int(np.argmax(np.asarray(reached) >= AIMED_RECALL))
    return router


def fit_router(vectors: DataFrame) -> Router | None:
    """Fit on a sample picked by a hash of the ids, in one task; None for an empty table."""
    share = min(1.0, 1.1 * SAMPLE_ROWS / max(1, vectors.count()))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))
    sample = vectors.where(place < share * (1 << 20)).orderBy(place, "vec_id").limit(SAMPLE_ROWS)
    schema = arrow_schema("router binary")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [b.column("embedding") for b in batches if b.num_rows]
        if columns:
            rows = np.concatenate([c.flatten().to_numpy().reshape(len(c), -1) for c in columns])
            yield pa.RecordBatch.from_arrays([pa.array([learned(rows).to_bytes()], pa.binary())], schema=schema)

    found = sample.repartition(1).mapInArrow(fit, "router binary").collect()
    return Router.from_bytes(bytes(found[0].router)) if found else None


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The 10 nearest vectors found for each query, both as ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``, the score being the Euclidean distance. Ties go to
    the smaller vec_id; rows with the query's own id are no candidates. Vectors that are zero, null
    or hold null or non-finite components take no part; an empty table gives no rows. Parts of any
    size are searched whole. Queries that find fewer than 10 vectors in theirs look into all parts.
    """
    prepare(vectors.sparkSession)
    not_zero = "exists(embedding, x -> x != 0)"
    vectors, queries = (table.where(not_zero) for table in usable(vectors, queries))
    router = fit_router(vectors)

    def by_part(values: np.ndarray) -> tuple[np.ndarray, bytes]:
        home = router.home(values)
        order = np.argsort(home, kind="stable")
        return order, home[order].astype(np.int64).tobytes()

    shards, total = packed(vectors, SHARD_ROWS, "parts", by_part)

    def search(unit: dict) -> Unit:
        ids, values = matrix(unit["ids"], unit["vectors"])
        asked, wanted = matrix(unit["q_ids"], unit["q_vectors"])
        home = np.frombuffer(unit["notes"], np.int64)
        visits = np.frombuffer(unit["q_notes"], np.int64).reshape(len(asked), -1)
        starts = np.searchsorted(home, np.arange(home.max() + 2))
        found = []
        for part in range(len(starts) - 1):
            rows = np.flatnonzero((visits == part).any(1))
            inside = slice(starts[part], starts[part + 1])
            if not len(rows) or starts[part] == starts[part + 1]:
                continue
            away = squared_distances(wanted[rows], values[inside])
            away[asked[rows][:, None] == ids[inside][None, :]] = np.inf
            last = min(K, away.shape[1]) - 1
            # Rounding may blur ties here, so everything about as near as the k-th is kept.
            limit = np.partition(away, last, axis=1)[:, last] * (1 + 1e-9) + 1e-12
            query, vector = np.nonzero((away <= limit[:, None]) & np.isfinite(away))
            found.append((rows[query], vector + starts[part]))
        query, vector = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        score = np.sqrt(((wanted[query] - values[vector]) ** 2).sum(1))
        # The nearest of all parts of this shard.
        order = np.lexsort((ids[vector], score, query))
        query, vector, score = query[order], vector[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < K
        return asked[query][first], ids[vector][first], score[first]

    def answers(asked: DataFrame, probes: int) -> DataFrame:
        def routed(values: np.ndarray) -> tuple[np.ndarray, bytes]:
            return np.arange(len(values)), router.visits(values, probes).astype(np.int64).tobytes()

        blocks, _ = packed(asked, QUERY_ROWS, "queries", routed)
        best = ranked(searched(units(shards, total, blocks), search), K, F.asc("score"))
        return written(best.select("query_id", "rank", "vec_id", "score"), "nearest")

    if router is None:
        return answers(queries, 1)
    found = answers(queries, router.probes)
    full = found.where(F.col("rank") == K).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti").select("vec_id", "embedding")
    if router.probes == router.parts or short.isEmpty():
        return found
    return found.join(full.toDF("query_id"), "query_id", "left_semi").unionByName(answers(short, router.parts))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors found for every hundredth vector, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))
