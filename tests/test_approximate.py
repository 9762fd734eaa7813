"""Approximate reports against exact answers computed by brute force from the same hours."""

from __future__ import annotations

import collections
import math
from decimal import Decimal

from builders import utc

from aquifer.operators.analytics import reporting_meters_approx, usage_quantiles_by_tenant
from aquifer.operators.samples import hourly_payloads
from aquifer.sources.tables import SCHEMAS


def _published(spark, data):
    return spark.createDataFrame(data, "meter string, hour_start timestamp, cycle_id long, usage long")


def _meters(spark, tenants):
    return spark.createDataFrame(
        [(m, "A", t, None, 7, 7, utc(2020, 1, 1)) for m, t in tenants.items()], SCHEMAS["meters"]
    )


def test_quantiles_are_group_values_within_rank_error(spark):
    data, tenants = [], {}
    for i in range(300):
        meter = f"m{i}"
        tenants[meter] = "big" if i < 200 else "small"
        for h in range(24):
            usage = (i * 37 + h * 11) % 97 if h != 5 else None
            data.append((meter, utc(2025, 1, 10, h), 1, usage))
    got = usage_quantiles_by_tenant(_published(spark, data), _meters(spark, tenants)).collect()
    groups = collections.defaultdict(list)
    for meter, _, _, usage in data:
        if usage is not None:
            groups[tenants[meter]].append(usage)
    for r in got:
        values = sorted(groups[r["tenant"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - n * 0.01 <= target <= hi + 1 + n * 0.01


def test_distinct_meters_exact_when_small_and_close_when_large(spark):
    data, tenants = [], {}
    for i in range(3000):
        meter = f"m{i:05d}"
        tenants[meter] = "big" if i >= 50 else "small"
        data.append((meter, utc(2025, 1, 10, 3), 1, 1))
        data.append((meter, utc(2025, 1, 10, 4), 1, 1))
    got = {r["tenant"]: r["meters"] for r in reporting_meters_approx(_published(spark, data), _meters(spark, tenants)).collect()}
    assert got["small"] == 50
    assert math.isclose(got["big"], 2950, rel_tol=0.05)


def test_payload_arrays_are_aligned_and_time_ordered(spark):
    hours = [("m1", 1, utc(2025, 1, 10, h), 5 * h, h, cost, "S1") for h, cost in ((3, None), (1, Decimal("0.5")), (2, None))]
    hours += [("m2", 1, utc(2025, 1, 10, 1), 7, None, None, None)]
    columns = "meter string, cycle_id long, hour_start timestamp, total long, usage long, cost decimal(18,6), serial string"
    packed = hourly_payloads(spark.createDataFrame(hours, columns), _meters(spark, {"m1": "t", "m2": "t"}))
    got = {(r.meter, r.metric.removeprefix("water_")): r for r in packed.collect()}
    first = 1736470800000
    dial = got["m1", "meter_reading_litres_total"]
    assert dial.timestamps == [first, first + 3_600_000, first + 7_200_000] and dial["values"] == [5.0, 10.0, 15.0]
    assert dial.n == 3 and dial.labels["serial"] == "S1"
    assert got["m1", "hourly_volumetric_cost_gbp"]["values"] == [0.5]
    assert got["m2", "hourly_usage_litres"]["values"] == [None] and ("m2", "hourly_volumetric_cost_gbp") not in got
