"""Reports over published hours against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import rows, tariff_row, utc

from aquifer.operators.analytics import best_known_hours, daily_usage_vs_norm, publication_blockers, with_published
from aquifer.plans.replay import with_later_costs
from aquifer.sources.tables import SCHEMAS

HOURS = "meter string, cycle_id long, hour_start timestamp, usage long, total long, is_estimated boolean"
ADVANCES = "meter string, cycle_id long, hwm_before timestamp, hwm_after timestamp"


def at(hour):
    return utc(2025, 2, 11, hour)


def test_published_values_win_over_later_readings(spark):
    hours = spark.createDataFrame(
        [
            ("m1", 1, at(0), 5, 100, False),
            ("m1", 2, at(0), 9, 900, True),
            ("m1", 1, at(1), 6, None, True),
            ("m1", 2, at(1), None, 107, True),
            ("m1", 2, at(2), 7, 114, False),
        ],
        HOURS,
    )
    out = best_known_hours(hours.where("cycle_id = 1 and not is_estimated"), hours)
    assert rows(out, "hour_start", "usage", "total", "status", "cycle_id") == [
        (at(0), 5, 100, "published", 1),
        (at(1), None, 107, "estimated", 2),
        (at(2), 7, 114, "final", 2),
    ]


def test_days_are_compared_with_the_median_of_earlier_complete_ones(spark):
    def day(meter, start, hours, usage):
        return [(meter, 1, start + dt.timedelta(hours=h), usage, 0, False) for h in range(hours)]

    # 30 March 2025 has 23 hours in London; the next days start at 23:00 UTC.
    data = day("m1", utc(2025, 3, 29), 24, 1) + day("m1", utc(2025, 3, 30), 23, 2)
    data += day("m1", utc(2025, 3, 30, 23), 23, 50) + day("m1", utc(2025, 3, 31, 23), 24, 3)
    data += day("m2", utc(2025, 2, 1), 24, 0) + day("m2", utc(2025, 2, 2), 24, 1)
    out = daily_usage_vs_norm(spark.createDataFrame(data, HOURS))
    assert rows(out, "meter", "day", "litres", "earlier_days", "norm", "ratio") == [
        ("m1", dt.date(2025, 3, 30), 46, 1, 24.0, 46 / 24),
        ("m1", dt.date(2025, 4, 1), 72, 2, 35.0, 72 / 35),
        ("m2", dt.date(2025, 2, 2), 24, 1, 0.0, None),
    ]


def test_an_estimate_blocks_until_it_is_published(spark):
    first = [("m1", 1, at(h), 1, h, h == 1) for h in range(4)]
    second = [("m1", 2, at(h), 1, h, h in (1, 3)) for h in range(4)]
    third = [("m1", 3, at(h), 1, h, h == 3) for h in range(4)]
    # The saved mark of m2 lies behind its estimate, so nothing is held back.
    other = [("m2", 1, at(h), 1, h, h == 0) for h in range(3)]
    hours = spark.createDataFrame(first + second + third + other, HOURS)
    advances = spark.createDataFrame([("m1", 1, None, at(0)), ("m1", 3, at(0), at(2)), ("m2", 1, at(0), at(2))], ADVANCES)
    progress = spark.createDataFrame([("m2", at(0))], "meter string, hwm timestamp")
    published = spark.createDataFrame([("m1", at(0)), ("m1", at(1)), ("m1", at(2))], "meter string, hour_start timestamp")
    out = with_published(publication_blockers(hours, advances, progress), published)
    assert [tuple(r) for r in out.collect()] == [("m1", at(1), 1, 2, 2, 2, True, False, utc(2025, 2, 18))]


def test_hours_sent_before_any_tariff_get_the_first_complete_one(spark):
    fetches = [tariff_row(1, at(1), 1.0, None, 1.0, 1.0), tariff_row(3, at(3), 1.5, 0.5, 1.0, 1.0), tariff_row(4, at(4), 9.0, 9.0, 1.0, 1.0)]
    data = [("m1", 2, at(0), 7, 0, False), ("m1", 2, at(1), None, 0, False), ("m1", 3, at(2), 7, 0, False)]
    published = spark.createDataFrame(data, HOURS)
    out = with_later_costs(published, spark.createDataFrame(fetches, SCHEMAS["tariff_fetches"]))
    assert rows(out, "hour_start", "tariff_cycle_id", "cost") == [
        (at(0), 3, Decimal("0.014000")),
        (at(1), None, None),
        (at(2), None, None),
    ]
    none = with_later_costs(published, spark.createDataFrame(fetches[:1], SCHEMAS["tariff_fetches"]))
    assert none.where("tariff_cycle_id is not null or cost is not null").isEmpty()
