"""Money, fetch windows, labels, state documents and status text."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from builders import rows, utc
from pyspark.sql import functions as F

from aquifer.functions.text import balance_text, future_time, gbp_text, human_duration, litres_text, past_time
from aquifer.operators.labels import label_override_audit, series_labels
from aquifer.operators.samples import batch_serial
from aquifer.operators.tariff import daily_charges, per_day, volumetric_cost, volumetric_rate
from aquifer.operators.windows import date_chunks, fetch_windows, unrecoverable_gaps
from aquifer.sources.state import progress_scan, quarantined_documents, tariff_scan
from aquifer.sources.tables import SCHEMAS


def test_volumetric_cost_exact_half_up(spark):
    df = spark.createDataFrame(
        [(1000, "1", "2"), (100, "1", "2"), (200, "1", "2"), (500, "2", "2"), (5, "2.4743", "1.5480")],
        "usage long, clean string, waste string",
    )
    rate = volumetric_rate(F.col("clean").cast("decimal(12,6)"), F.col("waste").cast("decimal(12,6)"))
    got = [r[0] for r in df.select(volumetric_cost("usage", rate)).collect()]
    assert got == [Decimal("3.000000"), Decimal("0.300000"), Decimal("0.600000"), Decimal("2.000000"),
                   Decimal("0.020112")]


def test_daily_charges(spark):
    eff = spark.createDataFrame(
        [(1, Decimal("1.25"), Decimal("2.75"), Decimal("365"), Decimal("730"), "fresh"),
         (2, None, None, None, None, "none")],
        "cycle_id long, clean_rate decimal(12,6), waste_rate decimal(12,6), water_fixed decimal(12,4), "
        "waste_fixed decimal(12,4), source string",
    )
    got = daily_charges(eff).collect()
    assert len(got) == 1
    assert got[0]["rate_per_m3"] == Decimal("4.000000") and got[0]["water_per_day"] == Decimal("1.0000")
    assert got[0]["waste_per_day"] == Decimal("2.0000")
    odd = spark.createDataFrame([(Decimal("38.25"),)], "x decimal(12,4)").select(per_day("x")).first()[0]
    assert odd == Decimal("0.1048")


def _meters(spark, data):
    full = [(m, "A", "t", None, b, c, utc(2020, 1, 1)) for m, b, c in data]
    return spark.createDataFrame(full, SCHEMAS["meters"])


def _progress(spark, data):
    return spark.createDataFrame(data, "meter string, hwm timestamp")


NOW = utc(2025, 6, 28, 11)  # 12:00 London


def test_fetch_windows(spark):
    meters = _meters(spark, [("a", 90, 7), ("b", 2, 7), ("c", 7, 7), ("d", 7, 7), ("e", 0, 0)])
    progress = _progress(spark, [("c", utc(2025, 6, 26, 8)), ("d", utc(2025, 5, 1, 8))])
    w = fetch_windows(meters, progress, F.lit(NOW))
    got = rows(w, "meter", "window_start", "window_end", "gap")
    assert got == [
        ("a", dt.date(2025, 6, 22), dt.date(2025, 6, 28), False),
        ("b", dt.date(2025, 6, 27), dt.date(2025, 6, 28), False),
        ("c", dt.date(2025, 6, 26), dt.date(2025, 6, 28), False),
        ("d", dt.date(2025, 6, 22), dt.date(2025, 6, 28), True),
        ("e", dt.date(2025, 6, 29), dt.date(2025, 6, 28), False),
    ]
    chunks = date_chunks(w, meters)
    assert chunks.where("meter = 'e'").count() == 0
    assert rows(chunks.where("meter = 'b'"), "chunk_no", "chunk_start", "chunk_end") == [
        (0, dt.date(2025, 6, 27), dt.date(2025, 6, 28))
    ]


def test_date_chunks_split_and_clip(spark):
    win = spark.createDataFrame(
        [("a", dt.date(2025, 1, 1), dt.date(2025, 1, 20)), ("b", dt.date(2025, 1, 5), dt.date(2025, 1, 5)),
         ("c", dt.date(2025, 1, 1), dt.date(2025, 1, 3))],
        "meter string, window_start date, window_end date",
    )
    meters = _meters(spark, [("a", 7, 7), ("b", 7, 7), ("c", 7, 0)])
    got = rows(date_chunks(win, meters), "meter", "chunk_start", "chunk_end")
    assert got == [
        ("a", dt.date(2025, 1, 1), dt.date(2025, 1, 7)),
        ("a", dt.date(2025, 1, 8), dt.date(2025, 1, 14)),
        ("a", dt.date(2025, 1, 15), dt.date(2025, 1, 20)),
        ("b", dt.date(2025, 1, 5), dt.date(2025, 1, 5)),
        ("c", dt.date(2025, 1, 1), dt.date(2025, 1, 1)),
        ("c", dt.date(2025, 1, 2), dt.date(2025, 1, 2)),
        ("c", dt.date(2025, 1, 3), dt.date(2025, 1, 3)),
    ]


def test_gap_on_the_eve_of_the_horizon_loses_nothing(spark):
    meters = _meters(spark, [("a", 7, 7), ("b", 7, 7)])
    # 23:00 London on 2025-06-21, the eve of the horizon 2025-06-22, is 22:00 UTC.
    progress = _progress(spark, [("a", utc(2025, 6, 21, 22)), ("b", utc(2025, 6, 20, 22))])
    gaps = unrecoverable_gaps(fetch_windows(meters, progress, F.lit(NOW)))
    assert rows(gaps, "meter", "resume_date", "lost_hours") == [
        ("a", dt.date(2025, 6, 22), 0),
        ("b", dt.date(2025, 6, 22), 24),
    ]


def test_series_labels_parse_rules(spark):
    meters = spark.createDataFrame(
        [("m1", "A1", "t", " a = 1,bad,c=x=y,,a=2", 7, 7, utc(2020, 1, 1)),
         ("m2", "A2", "t", "meter=X,__name__=n,Floor=1,floor=2,k=", 7, 7, utc(2020, 1, 1)),
         ("m3", "A3", "t", None, 7, 7, utc(2020, 1, 1))],
        SCHEMAS["meters"],
    )
    got = {(r["meter"], r["label"]): r["value"] for r in series_labels(meters).collect()}
    assert got == {
        ("m1", "meter"): "m1", ("m1", "account"): "A1", ("m1", "a"): "2", ("m1", "c"): "x=y",
        ("m2", "meter"): "X", ("m2", "account"): "A2", ("m2", "Floor"): "1", ("m2", "floor"): "2", ("m2", "k"): "",
        ("m3", "meter"): "m3", ("m3", "account"): "A3",
    }
    issues = rows(label_override_audit(meters), "meter", "issue", "count")
    assert issues == [("m1", "malformed", 1), ("m1", "repeated_key", 2), ("m2", "overrides_meter", 1),
                      ("m2", "reserved_name", 1)]


def test_batch_serial_is_that_of_the_latest_hour(spark):
    pub = spark.createDataFrame(
        [("m1", 1, utc(2025, 1, 1, h), s) for h, s in enumerate(["A", "A", "B"])]
        + [("m2", 1, utc(2025, 1, 1, h), s) for h, s in enumerate(["A", "A", None])],
        "meter string, cycle_id long, hour_start timestamp, serial string",
    )
    assert rows(batch_serial(pub), "meter", "serial", "hours") == [("m1", "B", 3), ("m2", None, 3)]


def _state(spark, docs):
    return spark.createDataFrame(docs, SCHEMAS["state_files"])


def test_progress_and_tariff_round_trip(spark):
    doc = {
        "meters": {"m1": {"last_pushed_hour": "2026-06-22T03:00:00+00:00", "last_new_data_push_unixtime": 1700000000,
                          "last_pushed_reading_litres": 12345}},
        "tariff": {"clean_water_rate_per_m3": 1.1, "wastewater_rate_per_m3": "2.2", "water_fixed_per_year": 110,
                   "wastewater_fixed_per_year": 220, "cached_at": "2026-06-22T03:00:00"},
    }
    # The stale copy and the broken documents are made up for the test.
    bad_time = {"meters": {"m2": {"last_pushed_hour": "22/06/2026 03:00"}}, "tariff": {"clean_water_rate_per_m3": "n/a"}}
    state = _state(spark, [
        ("s/a.json", utc(2026, 6, 22, 4), json.dumps(doc)),
        ("s/b.json.bak", utc(2026, 6, 23), json.dumps({"meters": {"m1": {"last_pushed_hour": "2026-01-01T00:00:00"}}})),
        ("s/c.json", utc(2026, 6, 22, 5), json.dumps(bad_time)),
        ("s/d.json", utc(2026, 6, 22, 5), '{"meters": {"m3":'),
    ])
    meters = _meters(spark, [("m1", 7, 7), ("m2", 7, 7), ("m3", 7, 7)])
    got = {r["meter"]: r for r in progress_scan(state, meters).collect()}
    assert got["m1"]["hwm"] == utc(2026, 6, 22, 3) and got["m1"]["last_push_at"] == dt.datetime.fromtimestamp(
        1700000000, dt.timezone.utc).replace(tzinfo=None)
    assert got["m1"]["last_total"] == 12345.0 and got["m1"]["status"] == "ok"
    assert got["m2"]["hwm"] is None and got["m2"]["status"] == "bad_time"
    assert got["m3"]["status"] == "no_entry"
    tariffs = {r["file_name"]: r for r in tariff_scan(state).collect()}
    assert set(tariffs) == {"s/a.json", "s/c.json"}
    assert tariffs["s/a.json"]["waste_rate"] == Decimal("2.2") and tariffs["s/a.json"]["complete"]
    assert tariffs["s/a.json"]["cached_at"] == utc(2026, 6, 22, 3)
    assert tariffs["s/c.json"]["clean_rate"] is None and not tariffs["s/c.json"]["complete"]
    assert rows(quarantined_documents(state), "file_name") == [("s/d.json",)]


def test_status_text(spark):
    now = F.lit(utc(2026, 7, 5, 12)).cast("timestamp")
    df = spark.createDataFrame(
        [(0.0, 0.0, None, utc(2026, 7, 5, 13), None), (1046.0, 3.25, 0.0, utc(2026, 7, 5, 12), utc(2026, 7, 5, 10, 30)),
         (None, None, -15.5, utc(2026, 7, 8, 14, 1), utc(2026, 7, 5, 11, 59, 59))],
        "litres double, charge double, balance double, next timestamp, past timestamp",
    )
    got = df.select(
        litres_text(F.col("litres")), gbp_text(F.col("charge"), "/day"), balance_text(F.col("balance")),
        future_time(F.col("next"), now), past_time(F.col("past"), now),
    ).collect()
    assert tuple(got[0]) == ("unknown", "unknown", "unknown", "2026-07-05 13:00:00 UTC (in 1 hour)", "never")
    assert tuple(got[1]) == ("1,046 L (1.046 m³)", "GBP 3.2500/day", "GBP 0.0000", "2026-07-05 12:00:00 UTC (now)",
                             "2026-07-05 10:30:00 UTC (1 hour 30 minutes ago)")
    assert tuple(got[2])[2:] == ("GBP -15.5000", "2026-07-08 14:01:00 UTC (in 3 days 2 hours)",
                                 "2026-07-05 11:59:59 UTC (1 second ago)")
    durations = spark.createDataFrame([(s,) for s in (0, 59, 60, 3599, 7200, 172800, 176400)], "s long")
    assert [r[0] for r in durations.select(human_duration(F.col("s"))).collect()] == [
        "0 seconds", "59 seconds", "1 minute", "59 minutes", "2 hours", "2 days", "2 days 1 hour"]


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_white_space_of_any_kind_is_trimmed_from_labels(spark):
    from aquifer.functions.labels import label_pairs

    # Made-up entries as typed by people: tabs, a non-breaking space, and an entry of tabs only.
    typed = spark.createDataFrame([("\tsite\t=\u00a0north side\u00a0,\t\t,a = b=c ",)], "extra string")
    pairs = typed.select(label_pairs("extra").alias("p")).first().p
    assert [(p.k, p.v) for p in pairs] == [("site", "north side"), ("a", "b=c")]


def test_iso_times_and_absurd_numbers(spark):
    from aquifer.functions.timecols import epoch_seconds_instant, iso_instant
    from aquifer.operators.tariff import volumetric_cost

    texts = ["2026-06-22T03:00:00Z", "20260622T030000Z", "20260622T0400+0100", "2026-06-22T04:00+01:00", "22/06/2026 03:00"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(iso_instant("t"))).collect()
    assert [r[0] for r in times] == [1782097200] * 4 + [None]
    numbers = spark.createDataFrame([(1.5,), (1e300,), (float("nan"),)], "x double")
    assert [r[0] for r in numbers.select(F.unix_micros(epoch_seconds_instant("x"))).collect()] == [1_500_000, None, None]
    usage = spark.createDataFrame([(1000,), (2**62,)], "u long")
    rate = F.lit("2.5").cast("decimal(13,6)")
    assert [r[0] and float(r[0]) for r in usage.select(volumetric_cost("u", rate)).collect()] == [2.5, None]


def test_text_after_a_state_document_is_quarantined(spark):
    from aquifer.sources.state import is_json_object

    # Deliberately damaged documents.
    bodies = ['{"meters": {}}', ' {"a": 1}\n', '{"a": 1} trailing', '{"a": 1}, {"b": 2}', "[1]", "", None, '{"a": ', "{'meters': {}}", "{}]"]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(is_json_object()).collect()
    assert [bool(r[0]) for r in found] == [True, True] + [False] * 8


def test_keys_of_any_white_space_are_audited(spark):
    # Made-up labels: a tab before the sign, and a key that repeats with a non-breaking space behind it.
    meters = spark.createDataFrame([("m1", "A", "t", "meter\t=x,a=1,a\u00a0=2", 1, 1, None)], SCHEMAS["meters"])
    assert rows(label_override_audit(meters), "issue", "count") == [("overrides_meter", 1), ("repeated_key", 2)]
