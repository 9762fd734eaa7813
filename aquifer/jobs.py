"""Runnable jobs: each takes a Spark session and a folder of landed tables.

Every function here reads the tables it needs from ``folder`` (``<name>.parquet``), applies
the library's operators with their default parameters and returns a DataFrame with the
documented columns. Parameters that name a moment default to one derived from the tables:
the first poll cycle for cycle-scoped jobs, the last saved state for fetch windows and the
last collector activity for health checks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.config import COST_METRIC
from aquifer.operators import analytics as an
from aquifer.operators import forecast as fc
from aquifer.operators import health as hl
from aquifer.operators import labels as lb
from aquifer.operators import readings as rd
from aquifer.operators import samples as sm
from aquifer.operators import windows as wn
from aquifer.operators import selection as sel
from aquifer.operators import tariff as tf
from aquifer.plans.fleet import Fleet
from aquifer.plans.replay import with_later_costs
from aquifer.sources import responses as rs
from aquifer.sources import state as st

# ---------------------------------------------------------------- responses and readings


def usage_response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct landed response with copy count and first landing time.

    The distinct responses, lines included, are written as a table (by cycle) and read back.
    """
    fleet = Fleet(spark, folder)
    path = f"{fleet.work_dir}/distinct_responses"
    rs.write_distinct_responses(rs.usage_response_scan(fleet.responses), path)
    return spark.read.parquet(path).select(*rs.SCAN_COLUMNS)


def valid_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct response, usable or rejected with its reason; rejects go to a quarantine table."""
    fleet = Fleet(spark, folder)
    path = f"{fleet.work_dir}/response_verdicts"
    rs.valid_responses(fleet.responses).write.mode("overwrite").parquet(path)
    verdicts = spark.read.parquet(path)
    verdicts.where(~F.col("valid")).write.mode("overwrite").parquet(f"{fleet.work_dir}/response_quarantine")
    return verdicts.select("meter", "cycle_id", "chunk_start", "valid", "reason")


def clipped_window_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Usable responses and whether their hour positions can be trusted."""
    return rd.clipped_window_guard(Fleet(spark, folder).responses)


def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamped hourly readings of every distinct usable response."""
    out = rd.hourly_readings(Fleet(spark, folder).responses)
    return out.select(
        "meter", "cycle_id", "chunk_start", "pos", "hour_start", "usage", "total", "is_estimated", "serial", "label"
    )


def deduplicated_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per meter, cycle and hour, with the responses claiming it."""
    return Fleet(spark, folder).deduplicated


def raw_response_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw document of the supplier, typed; readable ones are laid out by cycle, others quarantined."""
    from aquifer.sources.raw import land_documents, typed_documents

    fleet = Fleet(spark, folder)
    path = f"{fleet.work_dir}/typed_documents"
    typed_documents(fleet.landed.raw_responses).write.mode("overwrite").parquet(path)
    documents = spark.read.parquet(path)
    land_documents(documents, f"{fleet.work_dir}/landed")
    return documents.select("file_name", "meter", "cycle_id", "status", "is_error", "is_data_available", "lines")


def late_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that landed over an hour after their poll."""
    return rs.late_landing_audit(Fleet(spark, folder).responses, late_minutes=60)


def delivery_quality_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows, copies and rejects per billing account."""
    return rs.delivery_quality_by_account(Fleet(spark, folder).responses)


def missed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly polls with no landed response, per meter."""
    return rs.missed_polls(Fleet(spark, folder).responses)


# ---------------------------------------------------------------- state documents


def progress_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's saved progress; unparsable state documents are written to a quarantine table."""
    fleet = Fleet(spark, folder)
    st.quarantined_documents(fleet.landed.state_files).write.mode("overwrite").parquet(
        f"{fleet.work_dir}/state_quarantine"
    )
    return fleet.progress


def tariff_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The cached tariff of each current state document."""
    return st.tariff_scan(Fleet(spark, folder).landed.state_files)


# ---------------------------------------------------------------- tariff


def effective_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """The tariff each poll cycle prices with."""
    return Fleet(spark, folder).effective


def daily_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Combined rate and daily standing charges per priced cycle."""
    return tf.daily_charges(Fleet(spark, folder).effective)


def tariff_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles where the tariff in effect changed."""
    return tf.tariff_change_log(Fleet(spark, folder).effective)


# ---------------------------------------------------------------- selection


def _cycle_hours(fleet: Fleet, cycle: int) -> DataFrame:
    """One cycle's hour table; the cycle filter reaches the response scan."""
    return rd.cycle_hours(fleet.responses.where(F.col("cycle_id") == cycle), fleet.zone)


def after_high_water_mark(spark: SparkSession, folder: str, cycle: int | None = None) -> DataFrame:
    """The first cycle's readings strictly after each meter's saved HWM."""
    fleet = Fleet(spark, folder)
    cycle = fleet.first_cycle() if cycle is None else cycle
    kept = sel.after_high_water_mark(_cycle_hours(fleet, cycle), fleet.progress)
    return kept.select("meter", "hour_start", "usage", "total", "is_estimated", "serial")


def final_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and cycle, the readings before the first estimate, with the count held back."""
    out = sel.final_prefix(Fleet(spark, folder).hours)
    return out.select("meter", "cycle_id", "hour_start", "usage", "total", F.col("held").cast("long"))


def new_final_hours(spark: SparkSession, folder: str, cycle: int | None = None) -> DataFrame:
    """The hours one cycle newly finalises for every meter, priced; by default the first cycle.

    Runs the cycle: its samples are written before the upserted progress, and a rerun
    overwrites the cycle's outputs. Returns the selection the cycle wrote.
    """
    from aquifer.plans.cycle import run_cycle, written

    fleet = Fleet(spark, folder)
    cycle = fleet.first_cycle() if cycle is None else cycle
    out_dir = f"{fleet.work_dir}/cycle"
    run_cycle(fleet, cycle, out_dir)
    return written(spark, out_dir, "selection", cycle).select("meter", "hour_start", "usage", "total", "cost")


def replay_final_hours(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every hour the collector publishes over all landed polls, once, with its cycle and cost.

    Called again with the same ``state_dir``, it replays only the cycles that landed since.
    """
    return Fleet(spark, folder, replay_dir=state_dir).published.select("meter", "hour_start", "cycle_id", "usage", "total", "cost")


def hourly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Volumetric cost of every published hour."""
    return Fleet(spark, folder).published.select("meter", "hour_start", "cycle_id", "usage", "cost")


# ---------------------------------------------------------------- published-hour reports


def daily_usage_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Litres per tenant and local day from published hours."""
    fleet = Fleet(spark, folder)
    return an.daily_usage_by_tenant(fleet.published, fleet.meters)


def hourly_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean litres per tenant and local clock hour."""
    fleet = Fleet(spark, folder)
    return an.hourly_usage_profile(fleet.published, fleet.meters)


def daily_bill_per_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Volumetric cost plus standing charges per meter and local day."""
    fleet = Fleet(spark, folder)
    return an.daily_bill_per_meter(fleet.published, tf.daily_charges(fleet.effective))


def top_consumers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The top ``k`` meters by litres per tenant and local day."""
    fleet = Fleet(spark, folder)
    return an.top_consumers(fleet.published, fleet.meters, k=k)


def night_flow_leak_candidates(spark: SparkSession, folder: str, min_litres: int = 1) -> DataFrame:
    """Meter days with flow in all four small hours."""
    return an.night_flow_leak_candidates(Fleet(spark, folder).published, min_litres=min_litres)


def meter_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours where a meter's serial changed."""
    return an.meter_swaps(Fleet(spark, folder).hours)


def dial_usage_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Published hours whose dial movement disagrees with their usage."""
    return an.dial_usage_mismatch(Fleet(spark, folder).published)


def estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Last estimate against the published final value, per meter hour."""
    fleet = Fleet(spark, folder)
    return an.estimate_accuracy(fleet.published, fleet.hours)


def final_value_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Published hours the supplier revised afterwards."""
    fleet = Fleet(spark, folder)
    return an.final_value_revisions(fleet.published, fleet.hours)


def published_hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of unpublished hours inside each meter's published span."""
    return an.published_hour_gaps(Fleet(spark, folder).published)


def usage_quantiles_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly usage per tenant and day."""
    fleet = Fleet(spark, folder)
    return an.usage_quantiles_by_tenant(fleet.published, fleet.meters)


def reporting_meters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct publishing meters per tenant and day."""
    fleet = Fleet(spark, folder)
    return an.reporting_meters_approx(fleet.published, fleet.meters)


def finalisation_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the lag from an hour to its publication, per tenant."""
    fleet = Fleet(spark, folder)
    return an.finalisation_lag_profile(fleet.published, sm.meter_cycles(fleet.responses), fleet.meters)


def accounts_in_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose latest balance is negative."""
    fleet = Fleet(spark, folder)
    return an.accounts_in_debt(fleet.landed.account_fetches, fleet.meters)


def counter_increase(spark: SparkSession, folder: str, bucket: str = "hour") -> DataFrame:
    """Dial increase per meter and local hour (or day)."""
    return an.counter_increase(Fleet(spark, folder).published, bucket=bucket)


def counter_increase_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Dial increase per meter and local day."""
    return an.counter_increase(Fleet(spark, folder).published, bucket="day")


def refresh_daily_totals(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Litres, cost and dial increase per meter and local day, after adding the cycles new to ``state_dir``."""
    from aquifer.plans.totals import DailyTotals

    fleet = Fleet(spark, folder)
    totals = DailyTotals(fleet, state_dir or f"{fleet.work_dir}/totals")
    totals.refresh()
    return totals.totals()


def best_known_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Every meter hour: published if it was, else the newest final or estimated reading."""
    fleet = Fleet(spark, folder)
    return an.best_known_hours(fleet.known.where("sent"), fleet.known.where("not sent"))


def daily_usage_vs_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's complete days against the median of its earlier ones."""
    return an.daily_usage_vs_norm(Fleet(spark, folder).published)


def publication_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated hours that kept later final hours from being published."""
    fleet = Fleet(spark, folder)
    return an.with_published(an.publication_blockers(fleet.hours, fleet.advances, fleet.progress), fleet.published)


# ---------------------------------------------------------------- labels and samples


def series_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's base labels, one row per key."""
    return lb.series_labels(Fleet(spark, folder).meters)


def label_override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Issues found in each meter's extra label text."""
    return lb.label_override_audit(Fleet(spark, folder).meters)


def batch_serial(spark: SparkSession, folder: str) -> DataFrame:
    """The serial labelling each published batch."""
    return sm.batch_serial(Fleet(spark, folder).published)


def _hourly(fleet: Fleet) -> DataFrame:
    return sm.hourly_samples(fleet.published, fleet.meters)


def _snapshots(fleet: Fleet) -> DataFrame:
    polls = sm.meter_cycles(fleet.responses)
    return sm.snapshot_samples(polls, fleet.meters, fleet.effective, fleet.landed.account_fetches)


def _snapshot_counts(fleet: Fleet) -> DataFrame:
    polls = sm.meter_cycles(fleet.responses)
    return sm.snapshot_counts(sm.snapshot_values(polls, fleet.meters, fleet.effective, fleet.landed.account_fetches))


def hourly_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Dial, usage and cost samples of every published hour."""
    out = _hourly(Fleet(spark, folder))
    return out.select("meter", "metric", "ts_ms", "value", "labels", "cycle_id")


def snapshot_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Tariff and balance gauges of every meter poll."""
    return _snapshots(Fleet(spark, folder)).select("meter", "cycle_id", "metric", "ts_ms", "value", "labels")


def series_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Samples packed into time-ordered arrays per cycle and series."""
    fleet = Fleet(spark, folder)
    return sm.series_payloads(fleet.published, _snapshots(fleet), fleet.meters)


def push_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and publishing cycle: hours, span, last dial and samples sent."""
    fleet = Fleet(spark, folder)
    return sm.push_summary(fleet.published, _snapshot_counts(fleet))


def ingest_volume_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and snapshot samples per tenant and cycle."""
    fleet = Fleet(spark, folder)
    return sm.ingest_volume_by_tenant(fleet.published, _snapshot_counts(fleet), fleet.meters)


def series_cardinality_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct series and samples per tenant."""
    fleet = Fleet(spark, folder)
    return sm.series_cardinality_by_tenant(_hourly(fleet).unionByName(_snapshots(fleet)), fleet.meters)


def cost_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Costs of hours published before any tariff was known; their samples are written as a table."""
    fleet = Fleet(spark, folder)
    hours = with_later_costs(fleet.published, fleet.landed.tariff_fetches)
    samples = sm.hourly_samples(hours, fleet.meters).where(F.col("metric") == sm.metric(COST_METRIC))
    samples.write.mode("overwrite").parquet(f"{fleet.work_dir}/cost_backfill_samples")
    late = hours.where(F.col("tariff_cycle_id").isNotNull())
    return late.select("meter", "hour_start", "cycle_id", "tariff_cycle_id", "usage", "cost")


def tariff_change_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Published hours priced with another tariff than the one in force when the water was used."""
    fleet = Fleet(spark, folder)
    return tf.tariff_change_corrections(fleet.published, fleet.landed.tariff_fetches)


def usage_forecast(spark: SparkSession, folder: str, holdout: int = 24) -> DataFrame:
    """Expected hourly litres from ``holdout`` hours before each meter's last final hour to 48 after it."""
    return fc.usage_forecast(Fleet(spark, folder).published, holdout)


# ---------------------------------------------------------------- fetch windows


def _moment(table: DataFrame, column: str):
    """The latest value of a timestamp column as a literal; it travels as epoch microseconds,
    so the driver's local zone never touches it."""
    micros = table.agg(F.max(F.unix_micros(column))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _state_now(fleet: Fleet, now: datetime | None):
    """The poll moment for fetch windows: ``now`` (UTC), else the latest save of any state document,
    else the present, as on a first run."""
    if now is not None:
        return F.timestamp_micros(F.lit(round(now.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)))
    return F.coalesce(_moment(fleet.landed.state_files, "modified_at"), F.current_timestamp())


def fetch_windows(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """Per meter, the date window a poll must request."""
    fleet = Fleet(spark, folder)
    return wn.fetch_windows(fleet.meters, fleet.progress, _state_now(fleet, now)).drop("hwm")


def date_chunks(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """Each meter's fetch window split into request chunks."""
    fleet = Fleet(spark, folder)
    return wn.date_chunks(wn.fetch_windows(fleet.meters, fleet.progress, _state_now(fleet, now)), fleet.meters)


def unrecoverable_gaps(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """Meters whose HWM predates the horizon, with the hours lost."""
    fleet = Fleet(spark, folder)
    return wn.unrecoverable_gaps(wn.fetch_windows(fleet.meters, fleet.progress, _state_now(fleet, now)))


# ---------------------------------------------------------------- collector health


def _scan(fleet: Fleet) -> DataFrame:
    return hl.cycle_log_scan(fleet.landed.cycle_log)


def _log_now(fleet: Fleet):
    """Default moment for health checks: the latest cycle start in the log."""
    return _moment(fleet.landed.cycle_log, "started_at")


def cycle_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The cycle log, one row per meter and cycle."""
    return _scan(Fleet(spark, folder))


def cycle_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter, the health of its latest collector run."""
    return hl.cycle_health(_scan(Fleet(spark, folder)))


def collector_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and collector run, its span and counts."""
    return hl.collector_restarts(_scan(Fleet(spark, folder)))


def cycle_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failed cycles per meter."""
    return hl.cycle_failure_streaks(_scan(Fleet(spark, folder)))


def _status_updates(fleet: Fleet) -> DataFrame:
    return hl.status_updates(
        sm.meter_cycles(fleet.responses),
        sm.batch_summary(fleet.published),
        fleet.effective,
        sm.cycle_balances(fleet.landed.account_fetches),
        fleet.meters,
    )


def _status(fleet: Fleet) -> DataFrame:
    """One row per meter: what is known of it now."""
    return hl.current_status(hl.newest_updates(_status_updates(fleet)), fleet.progress)


def last_known_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter poll, every status field carried forward."""
    fleet = Fleet(spark, folder)
    return hl.last_known_status(_status_updates(fleet), fleet.progress)


def health_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The eight collector self-metrics of each meter."""
    fleet = Fleet(spark, folder)
    return hl.health_samples(hl.cycle_health(_scan(fleet)), _status(fleet))


def freshness_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Meters without recent success, new data or a fresh HWM at the latest collector activity."""
    fleet = Fleet(spark, folder)
    return hl.freshness_alerts(hl.cycle_health(_scan(fleet)), _status(fleet), _log_now(fleet))


def status_report(spark: SparkSession, folder: str) -> DataFrame:
    """One readable status row per meter at the latest collector activity."""
    fleet = Fleet(spark, folder)
    return hl.status_report(hl.cycle_health(_scan(fleet)), _status(fleet), _log_now(fleet))


# ---------------------------------------------------------------- cycle and delivery


def progress_upsert(spark: SparkSession, folder: str, cycle: int | None = None) -> DataFrame:
    """The progress table after the first cycle (or ``cycle``), as the cycle writes it after its samples.

    The cached tariff is never written, so it stays as it was.
    """
    from aquifer.plans.cycle import run_cycle, written

    fleet = Fleet(spark, folder)
    cycle = fleet.first_cycle() if cycle is None else cycle
    out_dir = f"{fleet.work_dir}/cycle"
    run_cycle(fleet, cycle, out_dir)
    return written(spark, out_dir, "progress", cycle).select("meter", "hwm", "last_push_at", "last_total", "advanced")


def collect_cycle(spark: SparkSession, folder: str, cycle: int | None = None) -> DataFrame:
    """Run the first (or the given) collection cycle end to end; returns its per-meter log rows.

    Outputs go to a fresh folder under the session's checkpoint folder.
    """
    from aquifer.plans.cycle import run_cycle

    fleet = Fleet(spark, folder)
    cycle = fleet.first_cycle() if cycle is None else cycle
    return run_cycle(fleet, cycle, f"{fleet.work_dir}/cycle")


def collect_pending_cycles(
    spark: SparkSession, folder: str, state_dir: str | None = None, send: Callable[[str, list[dict]], None] | None = None
) -> DataFrame:
    """Run every landed cycle that ``state_dir`` has not completed yet; returns their per-meter log rows.

    Started again with the same folder, it goes on where it stopped, also in the middle of a cycle.
    Samples, progress and the log stay there as tables; with ``send`` the samples also go to a
    remote store, and a meter whose samples are refused is tried again with the next cycle.
    """
    from aquifer.plans.cycle import Collector

    fleet = Fleet(spark, folder)
    return Collector(fleet, state_dir or f"{fleet.work_dir}/collector", send).run()


def series_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every cycle's series to the Parquet series store; returns what was stored per tenant and cycle."""
    from aquifer.sources.sinks import write_series

    fleet = Fleet(spark, folder)
    path = f"{fleet.work_dir}/series"
    write_series(sm.series_payloads(fleet.published, _snapshots(fleet), fleet.meters), fleet.meters, path)
    stored = spark.read.schema("tenant string, cycle_id long, snapshot boolean, n long").parquet(path)
    return stored.groupBy("tenant", "cycle_id").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if("snapshot").alias("snapshot_series"),
        F.sum("n").cast("long").alias("samples"),
    )


# ---------------------------------------------------------------- streams


def _landed_files(folder: str, table: str) -> str:
    """A glob over the landed files of ``table`` in ``folder``, for a file stream."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _stream_dirs(fleet: Fleet, name: str, state_dir: str | None) -> tuple[str, str]:
    """Where a stream writes and keeps its checkpoint; it goes on from there in a given ``state_dir``."""
    base = state_dir or f"{fleet.work_dir}/{name}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_response_validation(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Validate the landed responses as a stream; returns the verdict of every distinct response.

    Called again with the same ``state_dir``, this and the other streams read only files that landed since.
    """
    from aquifer.streaming.validation import validate_stream

    fleet = Fleet(spark, folder)
    out, ckpt = _stream_dirs(fleet, "validation", state_dir)
    return validate_stream(spark, _landed_files(folder, "usage_responses"), out, ckpt)


def stream_cycle_health(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Collector health maintained from the cycle log read as a stream."""
    from aquifer.streaming.health import cycle_health_stream

    fleet = Fleet(spark, folder)
    out, ckpt = _stream_dirs(fleet, "cycle_health", state_dir)
    return cycle_health_stream(spark, _landed_files(folder, "cycle_log"), out, ckpt)


def stream_final_readings(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Newly final hours emitted from the landed responses read as a stream, once each."""
    from aquifer.streaming.final_readings import final_readings_stream

    fleet = Fleet(spark, folder)
    out, ckpt = _stream_dirs(fleet, "final_readings", state_dir)
    hours = final_readings_stream(
        spark,
        _landed_files(folder, "usage_responses"),
        fleet.progress,
        lambda: fleet.landed.tariff_fetches,
        out,
        ckpt,
    )
    return hours.select("meter", "hour_start", "cycle_id", "usage", "total", "cost")


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and poll, a profile of the hourly feed."""
    return an.feed_profile(Fleet(spark, folder).hours)


def samples_at(
    spark: SparkSession,
    folder: str,
    metric: str | None = None,
    step_ms: int = 3_600_000,
    lookback_ms: int = 3 * 3_600_000,
) -> DataFrame:
    """Hourly usage evaluated on an hourly grid over the whole published span, 3-hour lookback."""
    from aquifer import config as C

    fleet = Fleet(spark, folder)
    metric = metric or C.METRIC_PREFIX + C.USAGE_METRIC
    hourly = _hourly(fleet)
    # Every hourly metric is stamped with hours of this span; a cost series may start later.
    sent = fleet.published.where("cost is not null") if metric.endswith(C.COST_METRIC) else fleet.published
    span = sent.agg(F.unix_millis(F.min("hour_start")), F.unix_millis(F.max("hour_start"))).first()
    if span[0] is None:
        return an.samples_at(hourly, metric, 0, -1, step_ms, lookback_ms)
    return an.samples_at(hourly, metric, span[0], span[1], step_ms, lookback_ms)
