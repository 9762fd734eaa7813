"""Reference SQL (DuckDB dialect) for samples, carried-forward status and self-metrics."""

from aquifer.operators.health_sql import HEALTH_CTES
from aquifer.operators.labels_sql import ENTRY_CTES
from aquifer.plans.replay_sql import FIRST_CYCLE_CTES, PROGRESS_CTES, PUBLISHED_CTES, READINGS_CTES, TARIFF_CTES

LABEL_MAP_CTES = ENTRY_CTES + """,
label_order AS (
  SELECT meter, 0 AS i, 'meter' AS k, meter AS v FROM meters
  UNION ALL SELECT meter, 0, 'account', account FROM meters
  UNION ALL SELECT meter, i, k, v FROM label_pairs
), label_last AS (
  SELECT meter, k, v, row_number() OVER (PARTITION BY meter, k ORDER BY i DESC) AS rn FROM label_order
), label_lists AS (
  SELECT meter, list({'key': k, 'value': v} ORDER BY k) AS entries
  FROM label_last WHERE rn = 1 AND k <> '__name__' GROUP BY meter
)"""

HOURLY_CTES = PUBLISHED_CTES + "," + LABEL_MAP_CTES + """,
batch_serials AS (
  SELECT meter, cycle_id, serial AS batch_serial FROM (
    SELECT meter, cycle_id, serial, row_number() OVER (PARTITION BY meter, cycle_id ORDER BY hour_start DESC) AS rn
    FROM published) WHERE rn = 1
), hourly_rows AS (
  SELECT p.meter, p.cycle_id, epoch_ms(p.hour_start) AS ts_ms, p.total, p.usage, p.cost,
         map_from_entries(list_concat(
           list_filter(l.entries, lambda e: b.batch_serial IS NULL OR e.key <> 'serial'),
           CASE WHEN b.batch_serial IS NOT NULL THEN [{'key': 'serial', 'value': b.batch_serial}] ELSE [] END))
           AS labels
  FROM published p JOIN batch_serials b USING (meter, cycle_id) LEFT JOIN label_lists l USING (meter)
), hourly AS (
  SELECT meter, cycle_id, 'water_meter_reading_litres_total' AS metric, ts_ms, CAST(total AS DOUBLE) AS value, labels
  FROM hourly_rows
  UNION ALL
  SELECT meter, cycle_id, 'water_hourly_usage_litres', ts_ms, CAST(usage AS DOUBLE), labels FROM hourly_rows
  UNION ALL
  SELECT meter, cycle_id, 'water_hourly_volumetric_cost_gbp', ts_ms, CAST(cost AS DOUBLE), labels
  FROM hourly_rows WHERE cost IS NOT NULL
)"""

SNAPSHOT_CTES = """
meter_polls AS (SELECT meter, cycle_id, min(requested_at) AS polled_at FROM usage_responses GROUP BY meter, cycle_id),
balances AS (
  SELECT account, cycle_id, any_value(current_balance) AS balance
  FROM account_fetches WHERE current_balance IS NOT NULL GROUP BY account, cycle_id
), snap_rows AS (
  SELECT q.meter, q.cycle_id, epoch_ms(q.polled_at) AS ts_ms, map_from_entries(l.entries) AS labels,
         e.source, e.clean_rate, e.waste_rate,
         CAST(round(e.water_fixed / 365, 4) AS DECIMAL(12,4)) AS water_per_day,
         CAST(round(e.waste_fixed / 365, 4) AS DECIMAL(12,4)) AS waste_per_day, b.balance
  FROM meter_polls q JOIN meters m USING (meter) LEFT JOIN label_lists l USING (meter)
  LEFT JOIN eff e ON e.cycle_id = q.cycle_id LEFT JOIN balances b ON b.account = m.account AND b.cycle_id = q.cycle_id
), snapshots AS (
  SELECT meter, cycle_id, 'water_tariff_clean_water_rate_gbp_per_m3' AS metric, ts_ms, CAST(clean_rate AS DOUBLE) AS value,
         labels FROM snap_rows WHERE source <> 'none'
  UNION ALL SELECT meter, cycle_id, 'water_tariff_wastewater_rate_gbp_per_m3', ts_ms, CAST(waste_rate AS DOUBLE), labels
  FROM snap_rows WHERE source <> 'none'
  UNION ALL SELECT meter, cycle_id, 'water_tariff_water_standing_charge_gbp_per_day', ts_ms, CAST(water_per_day AS DOUBLE),
         labels FROM snap_rows WHERE source <> 'none'
  UNION ALL SELECT meter, cycle_id, 'water_tariff_wastewater_standing_charge_gbp_per_day', ts_ms,
         CAST(waste_per_day AS DOUBLE), labels FROM snap_rows WHERE source <> 'none'
  UNION ALL SELECT meter, cycle_id, 'water_account_current_balance_gbp', ts_ms, balance, labels
  FROM snap_rows WHERE balance IS NOT NULL
)"""

ALL_SAMPLES_CTES = HOURLY_CTES + "," + SNAPSHOT_CTES

HOURLY_SAMPLES_SQL = HOURLY_CTES + """
SELECT meter, metric, ts_ms, value, labels, cycle_id FROM hourly"""

SNAPSHOT_SAMPLES_SQL = "WITH" + TARIFF_CTES + "," + LABEL_MAP_CTES + "," + SNAPSHOT_CTES + """
SELECT meter, cycle_id, metric, ts_ms, value, labels FROM snapshots"""

INGEST_VOLUME_BY_TENANT_SQL = ALL_SAMPLES_CTES + """,
counted AS (
  SELECT meter, cycle_id, 1 AS hourly, 0 AS snapshot FROM hourly
  UNION ALL SELECT meter, cycle_id, 0, 1 FROM snapshots
)
SELECT m.tenant, c.cycle_id, CAST(sum(c.hourly) AS BIGINT) AS hourly, CAST(sum(c.snapshot) AS BIGINT) AS snapshot,
       count(DISTINCT c.meter) AS meters
FROM counted c JOIN meters m USING (meter) GROUP BY m.tenant, c.cycle_id"""

SERIES_CARDINALITY_BY_TENANT_SQL = ALL_SAMPLES_CTES + """,
both_kinds AS (SELECT meter, metric, labels FROM hourly UNION ALL SELECT meter, metric, labels FROM snapshots)
SELECT m.tenant, count(DISTINCT (b.metric, list_sort(map_entries(b.labels)))) AS series, count(*) AS samples
FROM both_kinds b JOIN meters m USING (meter) GROUP BY m.tenant"""

SERIES_PAYLOADS_SQL = ALL_SAMPLES_CTES + """,
both_kinds AS (SELECT * FROM hourly UNION ALL SELECT * FROM snapshots)
SELECT cycle_id, meter, metric, any_value(labels) AS labels, list(ts_ms ORDER BY ts_ms) AS timestamps,
       list(value ORDER BY ts_ms) AS "values", CAST(count(*) AS INTEGER) AS n
FROM both_kinds GROUP BY cycle_id, meter, metric"""

STATUS_CTES = ALL_SAMPLES_CTES + """,
summary AS (
  SELECT meter, cycle_id, max(hour_start) AS last_hour,
         arg_max(total, hour_start) AS last_total
  FROM published GROUP BY meter, cycle_id
), updates AS (
  SELECT q.meter, q.cycle_id, s.last_hour AS hwm, CASE WHEN s.last_hour IS NOT NULL THEN timezone('UTC', q.polled_at) END
           AS push_at, CAST(s.last_total AS DOUBLE) AS dial, e.clean_rate, e.waste_rate, e.water_fixed, e.waste_fixed,
         b.balance
  FROM meter_polls q JOIN meters m USING (meter) LEFT JOIN summary s USING (meter, cycle_id)
  LEFT JOIN eff e ON e.cycle_id = q.cycle_id LEFT JOIN balances b ON b.account = m.account AND b.cycle_id = q.cycle_id
), seeded AS (
  SELECT * FROM updates
  UNION ALL
  SELECT p.meter, NULL, p.hwm, p.last_push_at, p.last_total, NULL, NULL, NULL, NULL, NULL
  FROM progress p WHERE p.meter IN (SELECT meter FROM meter_polls)
), carried AS (
  SELECT meter, cycle_id,
         last_value(hwm IGNORE NULLS) OVER w AS hwm, last_value(push_at IGNORE NULLS) OVER w AS push_at,
         last_value(dial IGNORE NULLS) OVER w AS dial, last_value(clean_rate IGNORE NULLS) OVER w AS clean_rate,
         last_value(waste_rate IGNORE NULLS) OVER w AS waste_rate, last_value(water_fixed IGNORE NULLS) OVER w AS water_fixed,
         last_value(waste_fixed IGNORE NULLS) OVER w AS waste_fixed, last_value(balance IGNORE NULLS) OVER w AS balance
  FROM seeded
  WINDOW w AS (PARTITION BY meter ORDER BY cycle_id ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), status AS (SELECT * FROM carried WHERE cycle_id IS NOT NULL)"""

LAST_KNOWN_STATUS_SQL = STATUS_CTES + """
SELECT meter, cycle_id, hwm, push_at, dial, clean_rate, waste_rate, water_fixed, waste_fixed, balance FROM status"""

LATEST_STATUS_CTES = STATUS_CTES + "," + HEALTH_CTES + """,
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter ORDER BY cycle_id DESC) AS rn FROM status) WHERE rn = 1
), joined AS (
  SELECT h.*, n.hwm, n.push_at, n.dial FROM health h LEFT JOIN newest n USING (meter)
)"""


def _secs(col: str) -> str:
    return f"coalesce(epoch_us({col}) / 1000000.0, 0)"


HEALTH_SAMPLES_SQL = LATEST_STATUS_CTES + f"""
SELECT meter, 'water_exporter_up' AS metric, 'gauge' AS kind, CAST(up AS DOUBLE) AS value FROM joined
UNION ALL SELECT meter, 'water_exporter_last_success_timestamp_seconds', 'gauge', {_secs('last_success')} FROM joined
UNION ALL SELECT meter, 'water_exporter_last_run_timestamp_seconds', 'gauge', {_secs('last_attempt')} FROM joined
UNION ALL SELECT meter, 'water_exporter_last_pushed_hour_timestamp_seconds', 'gauge', {_secs('hwm')} FROM joined
UNION ALL SELECT meter, 'water_exporter_last_new_data_push_timestamp_seconds', 'gauge', {_secs('push_at')} FROM joined
UNION ALL SELECT meter, 'water_exporter_last_pushed_reading_litres', 'gauge', coalesce(dial, 0) FROM joined
UNION ALL SELECT meter, 'water_exporter_samples_pushed_total', 'counter', CAST(coalesce(samples, 0) AS DOUBLE) FROM joined
UNION ALL SELECT meter, 'water_exporter_push_errors_total', 'counter', CAST(coalesce(failures, 0) AS DOUBLE) FROM joined"""


def _rule(name: str, col: str, hours: int) -> str:
    return f"""SELECT meter, '{name}' AS rule, {col} AS last_at,
       CASE WHEN {col} IS NOT NULL
            THEN CAST(trunc((epoch_us(t.now) - epoch_us({col})) / 1000000.0) AS BIGINT) END AS age_s
FROM joined, log_now t
WHERE {col} IS NULL OR epoch_us(t.now) - epoch_us({col}) > {hours} * CAST(3600000000 AS BIGINT)"""


FRESHNESS_ALERTS_SQL = LATEST_STATUS_CTES + """,
log_now AS (SELECT timezone('UTC', max(started_at)) AS now FROM cycle_log)
""" + "\nUNION ALL\n".join(
    [_rule("no_success", "last_success", 2), _rule("no_new_data", "push_at", 48), _rule("stale_hwm", "hwm", 72)]
)

PROGRESS_UPSERT_SQL = "WITH" + READINGS_CTES + "," + PROGRESS_CTES + FIRST_CYCLE_CTES + """,
moved AS (
  SELECT meter, max(hour_start) AS new_hwm, CAST(arg_max(total, hour_start) AS DOUBLE) AS new_total
  FROM c_new GROUP BY meter
), pushed AS (
  SELECT meter, timezone('UTC', max(requested_at)) AS new_push
  FROM usage_responses, first_cycle f WHERE cycle_id = f.c GROUP BY meter
)
SELECT p.meter,
       CASE WHEN m.new_hwm IS NOT NULL THEN m.new_hwm ELSE p.hwm END AS hwm,
       CASE WHEN m.new_hwm IS NOT NULL THEN u.new_push ELSE p.last_push_at END AS last_push_at,
       CASE WHEN m.new_hwm IS NOT NULL THEN m.new_total ELSE p.last_total END AS last_total,
       m.new_hwm IS NOT NULL AS advanced
FROM progress p LEFT JOIN moved m USING (meter) LEFT JOIN pushed u USING (meter)"""

SAMPLES_AT_SQL = HOURLY_CTES + """,
usage AS (
  SELECT meter, labels['serial'] AS serial, ts_ms, value,
         meter || '|' || coalesce('s:' || labels['serial'], 'none') AS series
  FROM hourly WHERE metric = 'water_hourly_usage_litres'
), bounds AS (SELECT min(ts_ms) AS a, max(ts_ms) AS b FROM usage),
grid AS (
  SELECT s.meter, s.serial, s.series, g.t
  FROM (SELECT DISTINCT meter, serial, series FROM usage) s,
       (SELECT unnest(range(a, b + 1, 3600000)) AS t FROM bounds) g
)
SELECT g.meter, g.serial, g.t AS t_ms, u.ts_ms AS sample_ts_ms, u.value
FROM grid g ASOF JOIN usage u ON g.series = u.series AND g.t >= u.ts_ms
WHERE g.t - u.ts_ms < 3 * 3600000"""
