"""Connected components of links between rows, on Spark tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifer.llm.tables import written


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` but the roots themselves.

    The root of a component is its smallest node. Large and small stars alternate: each node
    hands the smallest node it knows first to its larger neighbours and then to its smaller ones,
    until every component is one star. Each step is an aggregation and a join on the node, so a
    node with very many links is combined before the shuffle and split by a skewed join.
    """
    stars = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_nearest(both), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = written(large.distinct(), "large-stars")
        least = _nearest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        stars = written(small.unionByName(least.select("a", F.col("root").alias("b"))).distinct(), "small-stars")
