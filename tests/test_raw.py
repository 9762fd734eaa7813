"""Raw documents of the supplier: what counts as readable, typed lines, and the layout by cycle."""

from __future__ import annotations

import datetime as dt

from builders import utc, write_tables
from pyspark.sql import functions as F

from aquifer import jobs
from aquifer.sources.raw import land_documents, landed_documents, typed_documents
from aquifer.sources.tables import SCHEMAS

FLAGS = '"IsError":false,"IsDataAvailable":true'
# Made-up documents, most of them deliberately damaged.
READABLE = {
    "{" + FLAGS + ',"Lines":[{"Label":"0:00","Usage":" 12.5 ","Read":7,"IsEstimated":true,"MeterSerialNumberHis":"S"}]}':
        [("0:00", 12.5, 7.0, True, "S")],
    ' \n{"Lines": [{"usage": 1, "Read": 1e2, "Usage": "n/a"}, {"Label": 5, "IsEstimated": "true", "Usage": "1e2"}],' + FLAGS + "}\t":
        [(None, None, 100.0, None, None), (None, None, None, None, None)],
    "{" + FLAGS + "}": None,
    "{" + FLAGS + ',"Lines":null}': None,
    "{" + FLAGS + ',"Lines":[]}': [],
}
UNREADABLE = [
    None, "", "null", "[{" + FLAGS + "}]", "{" + FLAGS + "}{" + FLAGS + "}", "{" + FLAGS + "} x", "{" + FLAGS,
    "{'IsError':false,'IsDataAvailable':true}", '{"IsError":"false","IsDataAvailable":true}', '{"IsError":false}',
    "{" + FLAGS + ',"Lines":{}}', "{" + FLAGS + ',"Lines":[1]}', "{" + FLAGS + ',"Lines":[null]}', "<html></html>",
    "{" + FLAGS + ',"Lines":"[]"}', "{" + FLAGS + ',"x":NaN}', "{" + FLAGS + "}]",
]


def documents(bodies):
    at, day = utc(2026, 6, 23, 1), dt.date(2026, 6, 22)
    return [
        {"file_name": f"{k:03}", "meter": "m1", "account": "A", "cycle_id": 2026062300 + k % 3, "requested_at": at,
         "chunk_start": day, "chunk_end": day, "landed_at": at, "body": body}
        for k, body in enumerate(bodies)
    ]


def test_documents_are_typed_or_set_aside(spark, folder, tmp_path):
    raw = spark.createDataFrame(documents([*READABLE, *UNREADABLE]), SCHEMAS["raw_responses"])
    typed = typed_documents(raw)
    found = sorted(typed.collect(), key=lambda r: r.file_name)
    assert [r.status for r in found] == ["ok"] * len(READABLE) + ["unreadable"] * len(UNREADABLE)
    assert [r.lines and [tuple(x) for x in r.lines] for r in found[: len(READABLE)]] == list(READABLE.values())
    assert all(r.is_error is None and r.lines is None for r in found[len(READABLE) :])
    for _ in range(2):
        land_documents(typed, str(tmp_path))
    landed = landed_documents(spark, str(tmp_path))
    assert landed.schema == SCHEMAS["usage_responses"] and landed.count() == len(READABLE)
    one = landed.where(F.col("cycle_id") == 2026062301)
    scanned = one._jdf.queryExecution().toString().split("PartitionFilters")[1].split("PushedFilters")[0]
    assert one.count() == 2 and "= 2026062301)" in scanned
    assert spark.read.parquet(f"{tmp_path}/quarantine.parquet").count() == len(UNREADABLE)


def test_job_returns_one_row_per_document(spark, folder):
    write_tables(spark, folder, raw_responses=documents([*READABLE, *UNREADABLE, next(iter(READABLE))]))
    assert jobs.raw_response_landing(spark, folder).groupBy("status").count().where("status = 'ok'").first()["count"] == 6
