"""One collection cycle end to end on hand-built landed tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from builders import line, meter_row, response, rows, tariff_row, utc, write_tables

from aquifer import jobs
from aquifer.plans.cycle import run_cycle
from aquifer.plans.fleet import Fleet

# Now is 2026-06-28 12:00 London (11:00 UTC); the window starts 2026-06-22.
POLL = utc(2026, 6, 28, 11, 0)
CYCLE = 2026062811
DAY = dt.date(2026, 6, 22)
LINES = [
    line("0:00", 10.0, 1010.0),
    line("1:00", 11.0, 1021.0),
    line("2:00", 12.0, 1033.0),
    line("3:00", 13.0, 1046.0),
    line("4:00", 14.0, 1060.0, est=True),
]
# A second meter with its own, different feed, so that nothing leaks between meters.
OTHER = [line(f"{h}:00", 1.0, 5000.0 + h, serial="OT1") for h in range(6)]


def landed(spark, folder, state=None, available=True, tariffs=None, cycles=(CYCLE,)):
    responses = []
    for i, c in enumerate(cycles):
        at = POLL + dt.timedelta(hours=i)
        responses.append(response("m1", c, at, DAY, dt.date(2026, 6, 28), LINES, available=available))
        responses.append(response("m2", c, at, DAY, dt.date(2026, 6, 28), OTHER, account="ACC2"))
    write_tables(
        spark,
        folder,
        meters=[meter_row("m1"), meter_row("m2", account="ACC2", tenant="t2")],
        usage_responses=responses,
        tariff_fetches=tariffs if tariffs is not None else [tariff_row(c, POLL, 1.0, 2.0, 365.0, 730.0) for c in cycles],
        account_fetches=[{"account": "ACC1", "cycle_id": c, "fetched_at": POLL, "current_balance": 12.34,
                          "payment_due_amount": None} for c in cycles],
        state_files=state or [],
    )


def test_first_run_publishes_four_final_hours(spark, folder):
    landed(spark, folder)
    out = jobs.new_final_hours(spark, folder).where("meter = 'm1'")
    assert rows(out, "hour_start", "usage", "total", "cost") == [
        (utc(2026, 6, 21, 23), 10, 1010, Decimal("0.030000")),
        (utc(2026, 6, 22, 0), 11, 1021, Decimal("0.033000")),
        (utc(2026, 6, 22, 1), 12, 1033, Decimal("0.036000")),
        (utc(2026, 6, 22, 2), 13, 1046, Decimal("0.039000")),
    ]
    progress = jobs.progress_upsert(spark, folder).where("meter = 'm1'").first()
    assert progress["hwm"] == utc(2026, 6, 22, 2) and progress["last_total"] == 1046.0 and progress["advanced"]


def test_second_cycle_over_same_responses_sends_only_snapshots(spark, folder):
    landed(spark, folder, cycles=(CYCLE, CYCLE + 1))
    log = jobs.collect_pending_cycles(spark, folder, f"{folder}/state")
    assert rows(log, "meter", "cycle_id", "hours", "samples_pushed", "ok", "hwm") == [
        ("m1", CYCLE, 4, 4 * 3 + 5, True, utc(2026, 6, 22, 2)),
        ("m1", CYCLE + 1, 0, 5, True, utc(2026, 6, 22, 2)),
        ("m2", CYCLE, 6, 6 * 3 + 4, True, utc(2026, 6, 22, 4)),
        ("m2", CYCLE + 1, 0, 4, True, utc(2026, 6, 22, 4)),
    ]


def test_rerun_after_crash_writes_no_duplicates(spark, folder):
    landed(spark, folder)
    fleet = Fleet(spark, folder)
    out_dir = f"{folder}/out"
    run_cycle(fleet, CYCLE, out_dir)
    run_cycle(fleet, CYCLE, out_dir)
    samples = spark.read.parquet(f"{out_dir}/samples")
    assert samples.count() == samples.dropDuplicates(["meter", "metric", "ts_ms"]).count() == (4 * 3 + 5) + (6 * 3 + 4)


def test_resume_from_local_time_hwm_publishes_one_hour(spark, folder):
    body = json.dumps({"meters": {"m1": {"last_pushed_hour": "2026-06-22T02:00:00+01:00"}}})
    landed(spark, folder, state=[{"file_name": "state/a.json", "modified_at": POLL, "body": body}])
    out = jobs.new_final_hours(spark, folder).where("meter = 'm1'")
    assert rows(out, "hour_start", "total") == [(utc(2026, 6, 22, 2), 1046)]


def test_no_data_available_sends_snapshots_and_keeps_progress(spark, folder):
    landed(spark, folder, available=False)
    assert jobs.new_final_hours(spark, folder).where("meter = 'm1'").count() == 0
    progress = jobs.progress_upsert(spark, folder).where("meter = 'm1'").first()
    assert progress["hwm"] is None and not progress["advanced"]
    snaps = jobs.snapshot_samples(spark, folder).where("meter = 'm1'")
    assert snaps.count() == 5


def test_failed_tariff_fetch_uses_cached_tariff(spark, folder):
    tariffs = [
        tariff_row(CYCLE - 1, POLL - dt.timedelta(hours=1), 1.0, 2.0, 365.0, 730.0),
        tariff_row(CYCLE, POLL, None, None, None, None),
    ]
    landed(spark, folder, tariffs=tariffs)
    costs = [r[0] for r in rows(jobs.new_final_hours(spark, folder).where("meter = 'm1'"), "cost")]
    assert costs == [Decimal("0.030000"), Decimal("0.033000"), Decimal("0.036000"), Decimal("0.039000")]
    eff = jobs.effective_tariff(spark, folder).first()
    assert eff["source"] == "cached" and eff["tariff_cycle_id"] == CYCLE - 1


def test_snapshot_groups_are_independent(spark, folder):
    tariffs = [tariff_row(CYCLE, POLL, None, None, None, None)]
    landed(spark, folder, tariffs=tariffs)
    snaps = {r["meter"]: r["n"] for r in jobs.snapshot_samples(spark, folder).groupBy("meter").count()
             .withColumnRenamed("count", "n").collect()}
    assert snaps == {"m1": 1}


def test_estimate_in_first_chunk_holds_back_later_chunks(spark, folder):
    first = [line("0:00", 1.0, 1.0), line("1:00", 1.0, 2.0, est=True)] + [line(f"{h}:00", 1.0, 3.0 + h) for h in range(2, 24)]
    second = [line(f"{h}:00", 1.0, 100.0 + h) for h in range(24)]
    write_tables(
        spark,
        folder,
        meters=[meter_row("m1", chunk=1)],
        usage_responses=[
            response("m1", CYCLE, POLL, dt.date(2026, 6, 26), dt.date(2026, 6, 26), first),
            response("m1", CYCLE, POLL, dt.date(2026, 6, 27), dt.date(2026, 6, 27), second),
        ],
    )
    out = jobs.new_final_hours(spark, folder)
    assert rows(out, "hour_start") == [(utc(2026, 6, 25, 23),)]


@pytest.mark.parametrize("lines", [[], [line("0:00", 5.0, 105.0, est=True)]])
def test_a_cycle_with_nothing_final_and_its_rerun(spark, folder, tmp_path, lines):
    from aquifer.plans.cycle import run_cycle, written
    from aquifer.plans.fleet import Fleet

    day, at, out = dt.date(2026, 6, 22), utc(2026, 6, 23, 1), str(tmp_path / "out")
    final = response("m1", 2026062301, at, day, day, [line("0:00", 5.0, 105.0)])
    write_tables(spark, folder, meters=[meter_row("m1")], usage_responses=[final])
    assert [r.hours for r in run_cycle(Fleet(spark, folder), 2026062301, out).collect()] == [1]
    # The same cycle again, now without a final hour: none of the first run's rows may stay.
    write_tables(spark, folder, meters=[meter_row("m1")], usage_responses=[final | {"lines": lines}])
    assert sum(r.hours for r in run_cycle(Fleet(spark, folder), 2026062301, out).collect()) == 0
    assert written(spark, out, "selection", 2026062301).count() == 0
    assert [(r.meter, r.advanced) for r in jobs.progress_upsert(spark, folder).collect()] == [("m1", False)]
    assert jobs.new_final_hours(spark, folder).count() == 0
    jobs.series_sink(spark, folder).collect()
