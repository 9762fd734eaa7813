"""Series delivery: per tenant, bounded batches, snapshots first, every series once."""

from __future__ import annotations

import glob
import json
import os
import sys
import uuid

from builders import utc
from pyspark import cloudpickle

from aquifer.sources.sinks import sent_series, write_series
from aquifer.sources.tables import SCHEMAS

PAYLOADS = "cycle_id long, meter string, metric string, labels map<string,string>, timestamps array<long>, values array<double>, n int"


class FileSend:
    """Writes each call's batch as one JSON file under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, tenant, batch):
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "w") as fh:
            json.dump({"tenant": tenant, "batch": batch}, fh)


# Workers cannot import this test module, so its sender travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _inputs(spark):
    rows = []
    for m in range(6):
        meter = f"m{m}"
        rows.append((1, meter, "water_hourly_usage_litres", {"meter": meter}, [10, 20], [1.0, 2.0], 2))
        rows.append((1, meter, "water_account_current_balance_gbp", {"meter": meter}, [5], [3.0], 1))
        rows.append((1, meter, "water_meter_reading_litres_total", {"meter": meter}, [], [], 0))
    payloads = spark.createDataFrame(rows, PAYLOADS)
    meters = spark.createDataFrame(
        [(f"m{m}", "A", "hot" if m < 4 else "cold", None, 7, 7, utc(2020, 1, 1)) for m in range(6)], SCHEMAS["meters"]
    )
    return payloads, meters


def test_deliver_sends_every_nonempty_series_once(spark, tmp_path):
    payloads, meters = _inputs(spark)
    out = str(tmp_path)
    outcomes = sent_series(payloads, meters, FileSend(out), batch_size=3, partitions=3).collect()
    assert sorted((r.meter, r.ok, r.samples) for r in outcomes) == [(f"m{m}", True, 3) for m in range(6)]
    calls = [json.load(open(p)) for p in glob.glob(f"{out}/*.json")]
    assert all(len(c["batch"]) <= 3 for c in calls)
    sent = [(c["tenant"], s["labels"]["meter"], s["metric"]) for c in calls for s in c["batch"]]
    assert len(sent) == len(set(sent)) == 12
    assert all(t == ("hot" if int(m[1:]) < 4 else "cold") for t, m, _ in sent)
    for c in calls:
        by_meter = {}
        for s in c["batch"]:
            by_meter.setdefault(s["labels"]["meter"], []).append(s["metric"])
        for metrics in by_meter.values():
            if len(metrics) == 2:
                assert metrics[0] == "water_account_current_balance_gbp"


class Refusing(FileSend):
    """Takes snapshots from everyone but hourly series from no call that holds the refused meter."""

    def __call__(self, tenant, batch):
        if any(s["labels"]["meter"] == "m2" and not s["snapshot"] for s in batch):
            raise OSError("refused")
        super().__call__(tenant, batch)


def test_a_refused_meter_leaves_the_others_alone(spark, tmp_path):
    payloads, meters = _inputs(spark)
    found = {r.meter: r for r in sent_series(payloads, meters, Refusing(str(tmp_path)), partitions=1).collect()}
    assert [m for m, r in sorted(found.items()) if not r.ok] == ["m2"]
    assert found["m2"].samples == 1 and found["m2"].error == "OSError: refused" and found["m3"].samples == 3


def test_series_table_skips_empty_payloads(spark, tmp_path):
    payloads, meters = _inputs(spark)
    path = str(tmp_path / "series")
    write_series(payloads, meters, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 12 and stored.where("n = 0").count() == 0
    write_series(payloads, meters, path)
    assert spark.read.parquet(path).count() == 12
