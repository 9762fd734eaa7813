"""Collecting a backlog of cycles: stops, restarts, refused samples, and totals kept up to date."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import uuid
from glob import glob

import pytest
from builders import line, meter_row, response, rows, tariff_row, utc, write_tables
from pyspark import cloudpickle
from pyspark.sql import functions as F

from aquifer import jobs
from aquifer.operators.health import cycle_health, cycle_log_scan
from aquifer.plans import ledger
from aquifer.plans.cycle import Collector
from aquifer.plans.fleet import Fleet
from aquifer.plans.totals import DailyTotals

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = dt.date(2026, 6, 22)
CYCLES = [2026062300 + h for h in range(4)]


def landed(spark, folder, cycles=CYCLES):
    """Two meters whose polls each bring four more final hours, and a meter that is not in ``meters``."""
    polls = []
    for k, cycle in enumerate(CYCLES):
        if cycle in cycles:
            for m, meter in enumerate(("m1", "m2", "stray")):
                lines = [line(f"{h}:00", 2.0, 100.0 * m + 2 * h, est=h >= 4 * (k + 1)) for h in range(20)]
                polls.append(response(meter, cycle, utc(2026, 6, 23, k), DAY, DAY, lines))
    tariffs = [tariff_row(CYCLES[1], utc(2026, 6, 23, 1), 1.0, 2.0, 365.0, 730.0)]
    write_tables(spark, folder, meters=[meter_row("m1"), meter_row("m2")], usage_responses=polls, tariff_fetches=tariffs)


class Stopped(Exception):
    """Stands for a driver that is lost."""


def stop_at_write(monkeypatch, number):
    """Let a ledger fail right after so many writes."""
    write, count = ledger.Ledger.write, [0]

    def stopping(self, *args):
        found = write(self, *args)
        count[0] += 1
        if count[0] == number:
            raise Stopped
        return found

    monkeypatch.setattr(ledger.Ledger, "write", stopping)


def outcome(spark, state):
    book = Collector(Fleet(spark, "unused"), state).ledger
    samples = rows(book.read("samples"), "meter", "cycle_id", "metric", "ts_ms", "value")
    log = rows(book.read("log").where("ok"), "meter", "cycle_id", "hours", "samples_pushed", "hwm")
    return samples, log


def test_a_stop_anywhere_changes_nothing(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("aquifer.plans.cycle.CYCLES_PER_COMMIT", 2)
    landed(spark, folder)
    jobs.collect_pending_cycles(spark, folder, str(tmp_path / "whole"))
    expected = outcome(spark, str(tmp_path / "whole"))
    assert [(r[0], r[2]) for r in expected[1]] == [(m, 4) for m in ("m1", "m2", "stray") for _ in CYCLES]
    for number in (1, 4, 5, 6, 9):
        state = str(tmp_path / f"stopped-{number}")
        with monkeypatch.context() as patch:
            stop_at_write(patch, number)
            with pytest.raises(Stopped):
                jobs.collect_pending_cycles(spark, folder, state)
        jobs.collect_pending_cycles(spark, folder, state)
        assert outcome(spark, state) == expected
        assert jobs.collect_pending_cycles(spark, folder, state).count() == 0


class Store:
    """Writes each call to a file; refuses the hourly series of m1 in the second cycle."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, tenant, series):
        if any(s["labels"]["meter"] == "m1" and s["cycle_id"] == CYCLES[1] and not s["snapshot"] for s in series):
            raise OSError("refused")
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as file:
            json.dump(series, file)


def test_refused_samples_are_published_with_the_next_cycle(spark, folder, tmp_path):
    landed(spark, folder, CYCLES[:3])
    state, store = str(tmp_path / "state"), tmp_path / "store"
    store.mkdir()
    log = jobs.collect_pending_cycles(spark, folder, state, Store(str(store)))
    found = rows(log.where("meter != 'stray'"), "meter", "cycle_id", "ok", "hours", "samples_pushed", "hwm")
    hour = utc(2026, 6, 21, 23)
    at = {n: hour + dt.timedelta(hours=n - 1) for n in (4, 8, 12)}
    assert found == [
        ("m1", CYCLES[0], True, 4, 8, at[4]),
        ("m1", CYCLES[1], False, 0, 4, at[4]),
        ("m1", CYCLES[2], True, 8, 28, at[12]),
        ("m2", CYCLES[0], True, 4, 8, at[4]),
        ("m2", CYCLES[1], True, 4, 16, at[8]),
        ("m2", CYCLES[2], True, 4, 16, at[12]),
    ]
    sent = [(s["labels"]["meter"], t) for f in glob(f"{store}/*") for s in json.load(open(f))
            if s["metric"].endswith("hourly_usage_litres") and s["labels"] for t in s["timestamps"]]
    assert len(sent) == len(set(sent)) and sum(m == "m1" for m, _ in sent) == 12
    health = {r.meter: r for r in cycle_health(cycle_log_scan(log)).collect()}
    assert health["m1"].up == 1 and health["m1"].failures == 1 and health["m2"].samples == 40


def test_daily_totals_grow_with_the_cycles(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "COMMITS_PER_WHOLE", 2)
    columns = ["meter", "day", "hours", "litres", "cost", "increase", "last_cycle_id"]
    state = str(tmp_path / "state")
    for upto in (1, 2, 3, 4):
        landed(spark, folder, CYCLES[:upto])
        if upto == 3:
            with monkeypatch.context() as patch:
                stop_at_write(patch, 3)
                with pytest.raises(Stopped):
                    jobs.refresh_daily_totals(spark, folder, state)
        grown = rows(jobs.refresh_daily_totals(spark, folder, state), *columns)
        assert grown == rows(jobs.refresh_daily_totals(spark, folder), *columns)
    assert [r[2:4] for r in grown] == [(16, 32)] * 3 and [r[5] for r in grown] == [30] * 3
    status = DailyTotals(Fleet(spark, folder), state).status()
    last = jobs.last_known_status(spark, folder).where(F.col("cycle_id") == CYCLES[-1]).drop("cycle_id")
    assert rows(status, *last.columns) == rows(last, *last.columns)
    assert {r.push_at for r in last.collect()} == {utc(2026, 6, 23, 3)}
