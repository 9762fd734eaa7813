"""Estimate barrier, high-water mark and per-position timestamps."""

from __future__ import annotations

import datetime as dt

from builders import line, rows, utc

from aquifer.operators.readings import clipped_window_guard, cycle_hours, hourly_readings
from aquifer.operators.selection import after_high_water_mark, final_prefix, select_new_final
from aquifer.sources.tables import SCHEMAS

HOURS = "meter string, cycle_id long, hour_start timestamp, usage long, total long, is_estimated boolean, serial string"
PROGRESS = "meter string, hwm timestamp"


def hours(spark, data):
    return spark.createDataFrame(data, HOURS)


def test_prefix_stops_at_first_estimate(spark):
    day = [("m1", 1, utc(2025, 2, 11, h), 10 + h, 1000 + h, h == 2, "S") for h in range(4)]
    other = [("m2", 1, utc(2025, 2, 11, h), 1, 1, False, "S") for h in range(4)]
    out = final_prefix(hours(spark, day + other))
    assert rows(out.where("meter = 'm1'"), "hour_start") == [(utc(2025, 2, 11, 0),), (utc(2025, 2, 11, 1),)]
    assert [r["held"] for r in out.where("meter = 'm1'").collect()] == [1, 1]
    assert out.where("meter = 'm2'").count() == 4


def test_after_high_water_mark_is_strict(spark):
    data = [("m1", 1, utc(2025, 2, 11, h), 1, h, False, "S") for h in range(3)]
    progress = spark.createDataFrame([("m1", utc(2025, 2, 11, 0)), ("m2", None)], PROGRESS)
    out = after_high_water_mark(hours(spark, data), progress)
    assert rows(out, "hour_start") == [(utc(2025, 2, 11, 1),), (utc(2025, 2, 11, 2),)]


def test_estimate_at_or_before_hwm_does_not_block(spark):
    data = [("m1", 1, utc(2025, 2, 11, h), 1, h, h <= 1, "S") for h in range(4)]
    progress = spark.createDataFrame([("m1", utc(2025, 2, 11, 1))], PROGRESS)
    out = select_new_final(hours(spark, data), progress)
    assert rows(out, "hour_start") == [(utc(2025, 2, 11, 2),), (utc(2025, 2, 11, 3),)]


def test_missing_hour_does_not_stop_prefix(spark):
    data = [("m1", 1, utc(2025, 2, 11, h), 1, h, False, "S") for h in (0, 1, 3)]
    assert final_prefix(hours(spark, data)).count() == 3


def _responses(spark, data):
    return spark.createDataFrame(data, SCHEMAS["usage_responses"])


def _resp(meter, chunk_start, chunk_end, lines, requested_at=utc(2024, 11, 1, 12), cycle=1):
    return (meter, "A", cycle, requested_at, chunk_start, chunk_end, False, True, None, lines, requested_at)


def test_lines_become_ascending_hours_by_position(spark):
    lines = [line(f"{h}:00", 1.0, 100.0 + h, est=(h == 0), serial="SN1") for h in range(6)]
    out = hourly_readings(_responses(spark, [_resp("m1", dt.date(2025, 2, 11), dt.date(2025, 2, 11), lines,
                                                      requested_at=utc(2025, 2, 12, 1))]))
    got = rows(out, "pos", "hour_start", "is_estimated", "serial")
    assert [g[1] for g in got] == [utc(2025, 2, 11, h) for h in range(6)]
    assert got[0][2] is True and got[1][2] is False
    assert {g[3] for g in got} == {"SN1"}


def test_clock_change_days_give_distinct_local_instants(spark):
    spring = [line("x", 1.0, 1.0) for _ in range(23)]
    autumn = [line("x", 1.0, 1.0) for _ in range(25)]
    out = hourly_readings(_responses(spark, [
        _resp("m1", dt.date(2024, 3, 31), dt.date(2024, 3, 31), spring, requested_at=utc(2024, 4, 1, 6)),
        _resp("m2", dt.date(2024, 10, 27), dt.date(2024, 10, 27), autumn, requested_at=utc(2024, 10, 28, 6)),
    ]))
    spring_hours = [r[0] for r in rows(out.where("meter = 'm1'"), "hour_start")]
    autumn_hours = [r[0] for r in rows(out.where("meter = 'm2'"), "hour_start")]
    assert len(set(spring_hours)) == 23 and spring_hours[0] == utc(2024, 3, 31, 0) and spring_hours[-1] == utc(2024, 3, 31, 22)
    assert len(set(autumn_hours)) == 25 and autumn_hours[0] == utc(2024, 10, 26, 23) and autumn_hours[-1] == utc(2024, 10, 27, 23)


def test_clipped_window_guard_threshold(spark):
    polled = utc(2024, 11, 20, 12)
    short = [line("x", 1.0, 1.0) for _ in range(44)]
    enough = [line("x", 1.0, 1.0) for _ in range(45)]
    data = _responses(spark, [
        _resp("m1", dt.date(2024, 11, 10), dt.date(2024, 11, 11), short, requested_at=polled),
        _resp("m2", dt.date(2024, 11, 10), dt.date(2024, 11, 11), enough, requested_at=polled),
        _resp("m3", dt.date(2024, 11, 15), dt.date(2024, 11, 16), short, requested_at=polled),
    ])
    assert rows(clipped_window_guard(data), "meter", "kept") == [("m1", False), ("m2", True), ("m3", True)]
    assert rows(cycle_hours(data).groupBy("meter").count(), "meter") == [("m2",), ("m3",)]


def test_duplicate_hour_prefers_estimate_then_larger_dial(spark):
    polled = utc(2024, 11, 20, 12)
    a = [line("0:00", 5.0, 100.0), line("1:00", 5.0, 105.0)]
    b = [line("1:00", 6.0, 110.0, est=True)]
    data = _responses(spark, [
        _resp("m1", dt.date(2024, 11, 19), dt.date(2024, 11, 19), a, requested_at=polled),
        _resp("m1", dt.date(2024, 11, 19), dt.date(2024, 11, 19), a, requested_at=polled),
    ])
    assert cycle_hours(data).count() == 2
    overlap = spark.createDataFrame(
        [
            _resp("m1", dt.date(2024, 11, 19), dt.date(2024, 11, 19), a, requested_at=polled),
            ("m1", "A", 1, polled, dt.date(2024, 11, 19), dt.date(2024, 11, 19), False, True, None, [], polled),
        ],
        SCHEMAS["usage_responses"],
    )
    assert cycle_hours(overlap).count() == 2
    # Two distinct responses of one cycle claiming the same hours.
    lines_b = [line("0:00", 1.0, 90.0)] + b
    data2 = _responses(spark, [
        _resp("m1", dt.date(2024, 11, 19), dt.date(2024, 11, 19), a, requested_at=polled),
        _resp("m1", dt.date(2024, 11, 19), dt.date(2024, 11, 20), lines_b, requested_at=polled),
    ])
    got = rows(cycle_hours(data2), "hour_start", "usage", "total", "is_estimated")
    assert got == [(utc(2024, 11, 19, 0), 5, 100, False), (utc(2024, 11, 19, 1), 6, 110, True)]
