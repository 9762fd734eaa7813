"""How the lines of polls reach the hours that are wanted of them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from aquifer.operators.polls import cut_readings, newest_spans, published_readings
from aquifer.sources.tables import SCHEMAS

from builders import line, response, utc


def day_of_polls(spark, polls=3):
    """Made-up polls of one meter: the same day each time, its hour 0 with another serial."""
    day = dt.date(2024, 1, 5)
    lines = [line("h", float(k), 100.0 + k, est=k >= 20, serial="SN1" if k else "SN0") for k in range(24)]
    rows = [response("m", 2024010600 + c, utc(2024, 1, 6, c), day, day, lines) for c in range(polls)]
    return spark.createDataFrame(rows, SCHEMAS["usage_responses"])


def test_lines_move_alike_for_small_and_large_tables(spark):
    advances = spark.createDataFrame(
        [("m", 2024010600, None, utc(2024, 1, 5, 1)), ("m", 2024010602, utc(2024, 1, 5, 1), utc(2024, 1, 5, 3))],
        "meter string, cycle_id long, hwm_before timestamp, hwm_after timestamp",
    )
    found = published_readings(day_of_polls(spark), advances)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.hour_start.hour, r.cycle_id % 100, r.usage, r.total, r.is_estimated, r.serial) for r in found.collect()) == [
        (0, 0, 0, 100, False, "SN0"), (1, 0, 1, 101, False, "SN1"), (2, 2, 2, 102, False, "SN1"), (3, 2, 3, 103, False, "SN1"),
    ]


def test_each_hour_is_taken_from_its_newest_poll_alone(spark):
    def chunk(cycle, first, last, hours):
        days = dt.date(2024, 1, first), dt.date(2024, 1, last)
        return response("m", cycle, utc(2024, 1, 9), *days, [line("h", 1.0, float(cycle))] * hours)

    # Made-up polls: the second leaves a gap that only the first fills, the third repeats a day of the second.
    polls = [chunk(1, 4, 7, 96), chunk(2, 4, 4, 24), chunk(2, 6, 7, 48), chunk(3, 7, 7, 20)]
    responses = spark.createDataFrame(polls, SCHEMAS["usage_responses"])
    found = cut_readings(responses, newest_spans(responses)).collect()
    days = Counter((r.cycle_id, r.hour_start.day) for r in found)
    assert days == {(2, 4): 24, (1, 5): 24, (2, 6): 24, (3, 7): 20, (2, 7): 4}
