"""Usage forecasts on made-up meters: their pattern, their cut and what they must not see."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from aquifer.operators.forecast import usage_forecast

SCHEMA = "meter string, hour_start timestamp, usage long"
# The clocks go forward in the early morning of 29 March.
START = dt.datetime(2026, 3, 10)


def hours(meter, n, usage):
    return [(meter, START + dt.timedelta(hours=k), usage(k)) for k in range(n)]


def by_local_hour(k):
    """Use that follows the local clock: the local hour's number, 100 at seven."""
    at = START + dt.timedelta(hours=k)
    local = (at.hour + (at >= dt.datetime(2026, 3, 29, 1))) % 24
    return 100 if local == 7 else local


def test_forecasts_follow_the_local_clock(spark):
    n = 19 * 24
    rows = [*hours("m1", n, by_local_hour), *hours("short", 95, by_local_hour), *hours("enough", 96, by_local_hour)]
    rows += [("m1", START + dt.timedelta(hours=n + 90), None), ("none", START, None)]
    found = usage_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.meter for r in found} == {"m1", "enough"}
    m1 = sorted((r for r in found if r.meter == "m1"), key=lambda r: r.hour_start)
    assert [r.hour_start for r in m1] == [START + dt.timedelta(hours=k) for k in range(n - 24, n + 48)]
    assert [r.forecast for r in m1] == [by_local_hour(k) for k in range(n - 24, n + 48)]
    assert [r.actual for r in m1] == [by_local_hour(k) for k in range(n - 24, n)] + [None] * 48


def test_nothing_after_the_cut_matters(spark):
    draw = random.Random(5)
    table = spark.createDataFrame(hours("m1", 300, lambda k: draw.randrange(50)), SCHEMA)
    cut = START + dt.timedelta(hours=299 - 30)
    changed = table.withColumn("usage", F.when(F.col("hour_start") > F.lit(cut), 9999).otherwise(F.col("usage")))
    one, other = (
        {r.hour_start: r.forecast for r in usage_forecast(t, holdout=30).collect()} for t in (table, changed)
    )
    assert one == other and len(one) == 78 and min(one.values()) >= 0


def test_live_forecasts_and_an_empty_table(spark):
    table = spark.createDataFrame(hours("m1", 72, lambda k: 5), SCHEMA)
    live = usage_forecast(table, holdout=0).collect()
    assert len(live) == 48 and {(r.forecast, r.actual) for r in live} == {(5.0, None)}
    assert usage_forecast(table.limit(0)).collect() == []


def test_forecasts_beat_yesterday(spark, data_root):
    from aquifer import jobs
    from aquifer.plans.fleet import Fleet

    folder = f"{data_root}/sf0.01"
    found = jobs.usage_forecast(spark, folder).where("actual is not null")
    earlier = Fleet(spark, folder).published.select(
        "meter", (F.col("hour_start") + F.expr("interval 24 hours")).alias("hour_start"), F.col("usage").alias("earlier")
    )
    both = found.join(earlier.where("earlier is not null"), ["meter", "hour_start"])
    ours, yesterday = both.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("earlier") - F.col("actual")))
    ).first()
    assert ours < 0.9 * yesterday
