"""The fleet replay against a brute-force collector that applies every poll in order."""

from __future__ import annotations

import datetime as dt
import json
import random

from builders import line, meter_row, response, write_tables

from aquifer import jobs

DAY0 = dt.date(2026, 1, 10)
HOUR0 = dt.datetime(2026, 1, 10)  # London equals UTC in January.


def random_feed(seed: int, meters: int = 4, cycles: int = 30):
    """Polls in which hours turn final a few polls after first appearing, with lone estimates,
    revisions, copies and overlapping chunks (all made up for the test)."""
    rng = random.Random(seed)
    responses, truth = [], {}
    for m in range(meters):
        meter = f"m{m}"
        for c in range(cycles):
            at = HOUR0 + dt.timedelta(hours=48 + c)
            newest = 24 + c
            lines = []
            for h in range(48):
                usage = float(rng.randint(0, 9))
                final_after = h + rng.randint(0, 6)
                est = h > newest or final_after > newest or rng.random() < 0.03
                if h > newest:
                    break
                read = 1000.0 + h * 10 + (rng.randint(0, 1) if not est else 0)
                lines.append(line(f"{h % 24}:00", usage, read, est=est, serial="S" if rng.random() > 0.1 else ""))
            cycle_id = int(at.strftime("%Y%m%d%H"))
            first, second = lines[:24], lines[24:]
            responses.append(response(meter, cycle_id, at, DAY0, DAY0, first))
            if second:
                responses.append(response(meter, cycle_id, at, DAY0 + dt.timedelta(days=1),
                                          DAY0 + dt.timedelta(days=1), second))
            if rng.random() < 0.2:
                responses.append(response(meter, cycle_id, at, DAY0, DAY0, first))
            if rng.random() < 0.1:
                # A failed request for a later chunk of the same poll.
                responses.append(response(meter, cycle_id, at, DAY0 + dt.timedelta(days=2),
                                          DAY0 + dt.timedelta(days=2), None, is_error=True))
        truth[meter] = None if m == 0 else HOUR0 + dt.timedelta(hours=rng.randint(0, 20))
    return responses, truth


def brute_force(responses, start):
    """The collector's definition, one meter and one poll at a time."""
    polls = {}
    seen = set()
    for r in responses:
        key = (r["meter"], r["cycle_id"], r["chunk_start"])
        if key in seen or r["is_error"] or not r["is_data_available"] or not r["lines"]:
            continue
        seen.add(key)
        base = dt.datetime.combine(r["chunk_start"], dt.time())
        for pos, ln in enumerate(r["lines"]):
            hour = base + dt.timedelta(hours=pos)
            cand = (bool(ln["is_estimated"]), int(ln["read"]), int(ln["usage"]), ln["serial"] or None)
            slot = polls.setdefault((r["meter"], r["cycle_id"]), {})
            if hour not in slot or cand > slot[hour]:
                slot[hour] = cand
    out = {}
    hwm = dict(start)
    for (meter, cycle), hours in sorted(polls.items()):
        h = hwm.get(meter)
        for hour in sorted(hours):
            if h is not None and hour <= h:
                continue
            est, total, usage, _ = hours[hour]
            if est:
                break
            out[(meter, hour)] = (cycle, usage, total)
            hwm[meter] = hour
    return out


def test_replay_matches_brute_force(spark, folder):
    for seed in (1, 2):
        responses, start = random_feed(seed)
        state = {"meters": {m: {"last_pushed_hour": h.isoformat()} for m, h in start.items() if h is not None}}
        write_tables(
            spark,
            folder,
            meters=[meter_row(m) for m in start],
            usage_responses=responses,
            state_files=[{"file_name": "s.json", "modified_at": HOUR0, "body": json.dumps(state)}],
        )
        got = {(r["meter"], r["hour_start"]): (r["cycle_id"], r["usage"], r["total"])
               for r in jobs.replay_final_hours(spark, folder).collect()}
        expected = brute_force(responses, {m: h for m, h in start.items() if h is not None})
        assert got == expected
        assert len(got) > 50
