"""Streams against their batch equivalents, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

from builders import  utc
from pyspark.sql import functions as F

from aquifer import jobs
from aquifer.operators.health import cycle_health, cycle_log_scan
from aquifer.plans.fleet import Fleet
from aquifer.plans.replay import ResumableReplay
from aquifer.sources.responses import valid_responses
from aquifer.sources.tables import SCHEMAS, read_table, table_path
from aquifer.streaming.health import cycle_health_stream


def split_by_cycle(spark, df, out_dir, parts):
    """Land a table as several files, in cycle order, one group of cycles per file."""
    cycles = sorted(r[0] for r in df.select("cycle_id").distinct().collect())
    step = -(-len(cycles) // parts)
    for i in range(parts):
        group = cycles[i * step:(i + 1) * step]
        if group:
            df.where(F.col("cycle_id").isin(group)).coalesce(1).write.parquet(f"{out_dir}/part-{i:03d}")
    return [f"{out_dir}/part-{i:03d}" for i in range(parts)]


def land(src_parts, landing, upto):
    """Make the first ``upto`` part files visible in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, part in enumerate(src_parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = f"{landing}/{i:03d}-{name}"
                if not os.path.exists(target):
                    os.link(f"{part}/{name}", target)


def key(rows, *cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_stream_cycle_health_equals_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    log = read_table(spark, folder, "cycle_log")
    cols = ["meter", "run_id", "up", "last_attempt", "last_success", "samples", "failures", "in_progress", "next_poll"]
    expected = key(cycle_health(cycle_log_scan(log)).collect(), *cols)
    shuffled = log.orderBy(F.rand(7))
    parts = split_by_cycle(spark, shuffled, str(tmp_path / "parts"), 3)
    parts.append(parts[1])
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(parts, landing, 2)
    cycle_health_stream(spark, landing, out, ckpt, files_per_batch=1)
    land(parts, landing, 4)
    got = cycle_health_stream(spark, landing, out, ckpt, files_per_batch=1)
    assert key(got.collect(), *cols) == expected


def test_replay_in_batches_resumes_to_the_same_result(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    fleet = Fleet(spark, folder, work_dir=str(tmp_path / "whole"))
    whole = key(fleet.advances.collect(), "meter", "cycle_id", "hwm_before", "hwm_after")
    cycles = sorted(r[0] for r in fleet.responses.select("cycle_id").distinct().collect())
    third = len(cycles) // 3
    batches = [(cycles[0], cycles[third]), (cycles[third + 1], cycles[2 * third]), (cycles[2 * third + 1], cycles[-1])]
    replay = ResumableReplay(spark, str(tmp_path / "batched"))
    replay.run(fleet.responses, fleet.progress, batches[:2])
    # A stop after two batches; the rerun skips the committed ones.
    again = replay.run(fleet.responses, fleet.progress, batches)
    assert key(again.collect(), "meter", "cycle_id", "hwm_before", "hwm_after") == whole
    assert replay.last_committed() == cycles[-1]


def test_replay_ignores_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base = key(jobs.replay_final_hours(spark, folder).collect(), "meter", "hour_start", "cycle_id", "usage")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = key(jobs.replay_final_hours(spark, folder).collect(), "meter", "hour_start", "cycle_id", "usage")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == other
    hours = [(r[0], r[1]) for r in base]
    assert len(hours) == len(set(hours))


def test_jobs_go_on_from_their_state_folder(spark, data_root, tmp_path):
    """Each job runs over the first half of the cycles, then again over all; both ways agree."""
    source, half = f"{data_root}/sf0.001", str(tmp_path / "landed")
    tables = {name: read_table(spark, source, name) for name in SCHEMAS if os.path.exists(table_path(source, name))}
    cycles = sorted(r[0] for r in tables["usage_responses"].select("cycle_id").distinct().collect())
    middle = cycles[len(cycles) // 2]

    def land_part(keep):
        for name, table in tables.items():
            by_cycle = name in ("usage_responses", "cycle_log")
            if by_cycle or keep != f"cycle_id > {middle}":
                part = table.where(keep) if by_cycle else table
                part.coalesce(1).write.mode("append").parquet(table_path(half, name))

    names = ["replay_final_hours", "stream_final_readings", "stream_response_validation", "stream_cycle_health"]
    land_part(f"cycle_id <= {middle}")
    first = {n: getattr(jobs, n)(spark, half, state_dir=str(tmp_path / n)).count() for n in names}
    land_part(f"cycle_id > {middle}")
    for name in names:
        again = getattr(jobs, name)(spark, half, state_dir=str(tmp_path / name)).collect()
        whole = getattr(jobs, name)(spark, source).collect()
        assert sorted(map(str, again)) == sorted(map(str, whole)) and first[name] > 0, name
