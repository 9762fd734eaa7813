"""Exact and approximate vector search against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquifer.llm import kd_trees, vectors as blocks
from aquifer.llm.kd_trees import largest_products
from aquifer.llm.learned_partitions import nearest
from aquifer.llm.tables import prepare

SCHEMA = "vec_id long, embedding array<float>, score string"
ODD = [
    (9001, None, "x"), (9002, [], "x"), (9003, [0.1, None] + [0.0] * 6, "x"), (9004, [float("nan")] * 8, "x"),
    (9005, [float("inf")] * 8, "x"), (9006, [1.0, 2.0], "x"),
]


def clustered(n: int, width: int = 8) -> np.ndarray:
    draw = np.random.default_rng(3)
    values = draw.normal(size=(20, width))[draw.integers(0, 20, n)] + draw.normal(scale=0.4, size=(n, width))
    values[5:25] = values[5:6]
    return values.astype(np.float32)


def table(spark, values):
    prepare(spark)
    return spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(values)] + ODD, SCHEMA)


def test_largest_products_equal_brute_force(spark, monkeypatch):
    for module, name, value in ((kd_trees, "SHARD_ROWS", 400), (kd_trees, "QUERY_ROWS", 7), (kd_trees, "LEAF_ROWS", 16)):
        monkeypatch.setattr(module, name, value)
    values = clustered(1500)
    rows = table(spark, values)
    found = largest_products(rows, rows.where(F.col("vec_id") % 50 == 5)).collect()
    whole = np.floor(values.astype(float) * 1024).astype(np.int64)
    expected = []
    for q in range(5, 1500, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        expected += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_copies_of_queries_are_not_collected(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_GROUPS", 3)
    shards, queries = (
        spark.range(n).selectExpr("int(id) as block", "binary('') as ids", "binary('') as vectors", "binary('') as notes")
        for n in (8, 5)
    )
    pairs = blocks.units(shards, 8, queries)
    assert sorted((r.q_block, r.block) for r in pairs.collect()) == [(q, s) for q in range(5) for s in range(8)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("search", [largest_products, nearest])
def test_few_vectors_and_none(spark, search):
    rows = table(spark, clustered(4))
    found = search(rows, rows).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, r) for q in range(4) for r in (1, 2, 3)]
    assert search(rows.limit(0), rows.limit(0)).collect() == []


@pytest.mark.parametrize("search", [largest_products, nearest])
def test_queries_of_another_length_find_nothing(spark, search):
    rows = table(spark, clustered(20))
    short = spark.createDataFrame([(k, [1.0, 2.0], "x") for k in range(50, 60)] + [(3, [0.5] * 8, "x")], SCHEMA)
    assert {r.query_id for r in search(rows, short).collect()} == {3}


def test_most_nearest_vectors_are_found(spark, monkeypatch):
    values = clustered(6000)
    rows = table(spark, values).union(table(spark, np.zeros((1, 8))).where("vec_id = 0").withColumn("vec_id", F.lit(9999).cast("long")))
    found = nearest(rows, rows.where(F.col("vec_id") % 50 == 5)).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(5, 6000, 50):
        away = np.sqrt(((values.astype(float) - values[q].astype(float)) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(6000), away)) if i != q][:10]
        assert by_query[q] == sorted(by_query[q]) and len(by_query[q]) == 10
        assert all(abs(away[i] - s) < 1e-12 for s, i in by_query[q])
        hits += len(set(true) & {i for _, i in by_query[q]})
    assert hits >= 0.9 * 10 * len(by_query)
    assert [i for _, i in by_query[5]] == list(range(6, 16))
    assert [t.count() for t in blocks.usable(rows, rows.where("vec_id < 10"))] == [6001, 10]


def test_queries_far_from_all_vectors_still_get_ten(spark):
    # Nearly all vectors are one and the same, so most parts stay empty.
    values = np.tile(clustered(6)[5], (900, 1))
    values[0] = -values[0]
    rows = table(spark, values)
    found = nearest(rows, rows.where("vec_id in (0, 7)")).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(0, i) for i in range(1, 11)] + [
        (7, i) for i in range(1, 12) if i != 7
    ]
