"""Reference SQL (DuckDB dialect) for the reading path, used to test the Spark jobs.

The tables are views named after the landed tables. Timestamps are UTC. The replay is
written from its definition, as a recursive walk over each meter's cycles, rather than with
the jump intervals the Spark job folds.
"""

# Distinct usable responses the guard keeps, exploded by position, then one row per hour.
READINGS_CTES = """
resp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter, cycle_id, chunk_start ORDER BY landed_at) AS copy_no
    FROM usage_responses) WHERE copy_no = 1
), usable AS (
  SELECT * FROM resp
  WHERE NOT is_error AND is_data_available AND coalesce(len(lines), 0) > 0
), kept AS (
  SELECT * FROM usable
  WHERE NOT (chunk_start < CAST(timezone('Europe/London', requested_at) AS DATE) - 6
             AND len(lines) < (date_diff('day', chunk_start, chunk_end) + 1) * 24 - 3)
), lined AS (
  SELECT meter, cycle_id, chunk_start, requested_at,
         unnest(lines) AS l, unnest(range(len(lines))) AS pos
  FROM kept
), rd AS (
  SELECT meter, cycle_id, chunk_start, requested_at,
         make_timestamp(epoch_us(timezone('Europe/London', CAST(chunk_start AS TIMESTAMP)))
                        + pos * 3600000000) AS hour_start,
         CAST(trunc(l.usage) AS BIGINT) AS usage, CAST(trunc(l.read) AS BIGINT) AS total,
         coalesce(l.is_estimated, false) AS is_estimated, nullif(l.serial, '') AS serial
  FROM lined
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter, cycle_id, hour_start
           ORDER BY is_estimated DESC, total DESC NULLS LAST, usage DESC NULLS LAST,
                    serial DESC NULLS LAST) AS rn,
         count(DISTINCT chunk_start) OVER (PARTITION BY meter, cycle_id, hour_start) AS copies
  FROM rd
), dd AS (
  SELECT meter, cycle_id, hour_start, usage, total, is_estimated, serial, CAST(copies AS INTEGER) AS copies
  FROM ranked WHERE rn = 1
)"""

# Saved progress: latest entry of each meter in the current, parsable state documents.
PROGRESS_CTES = """
docs AS (
  SELECT file_name, modified_at, body FROM state_files
  WHERE file_name LIKE '%.json' AND json_valid(body) AND json_type(body) = 'OBJECT'
), entries AS (
  SELECT d.file_name, d.modified_at, e.key AS meter, e.value AS entry
  FROM docs d, json_each(d.body, '$.meters') e
  WHERE json_type(d.body, '$.meters') = 'OBJECT'
), latest AS (
  SELECT meter, arg_max(entry, (modified_at, file_name)) AS entry FROM entries GROUP BY meter
), parsed AS (
  SELECT meter, entry ->> 'last_pushed_hour' AS raw_hour,
         CASE WHEN regexp_matches(entry ->> 'last_pushed_hour',
                 '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:\\d{2})?$')
              THEN CASE WHEN regexp_matches(entry ->> 'last_pushed_hour', '(Z|[+-]\\d{2}:\\d{2})$')
                        THEN timezone('UTC', CAST(entry ->> 'last_pushed_hour' AS TIMESTAMPTZ))
                        ELSE CAST(entry ->> 'last_pushed_hour' AS TIMESTAMP) END END AS hwm,
         make_timestamp(CAST(round(TRY_CAST(entry ->> 'last_new_data_push_unixtime' AS DOUBLE) * 1000000) AS BIGINT))
           AS last_push_at,
         TRY_CAST(entry ->> 'last_pushed_reading_litres' AS DOUBLE) AS last_total
  FROM latest
), progress AS (
  SELECT m.meter, p.hwm, p.last_push_at, p.last_total,
         CASE WHEN p.meter IS NULL THEN 'no_entry'
              WHEN p.raw_hour IS NOT NULL AND p.hwm IS NULL THEN 'bad_time' ELSE 'ok' END AS status
  FROM meters m LEFT JOIN parsed p USING (meter)
)"""

# The tariff each poll cycle prices with.
TARIFF_CTES = """
fetches AS (
  SELECT cycle_id,
         CAST(clean_water_rate_per_m3 AS DECIMAL(12,6)) AS clean_rate,
         CAST(wastewater_rate_per_m3 AS DECIMAL(12,6)) AS waste_rate,
         CAST(water_fixed_per_year AS DECIMAL(12,4)) AS water_fixed,
         CAST(wastewater_fixed_per_year AS DECIMAL(12,4)) AS waste_fixed
  FROM tariff_fetches
  WHERE clean_water_rate_per_m3 IS NOT NULL AND wastewater_rate_per_m3 IS NOT NULL
    AND water_fixed_per_year IS NOT NULL AND wastewater_fixed_per_year IS NOT NULL
), polled AS (
  SELECT DISTINCT cycle_id FROM usage_responses
), eff AS (
  SELECT p.cycle_id, f.cycle_id AS tariff_cycle_id, f.clean_rate, f.waste_rate, f.water_fixed, f.waste_fixed,
         CASE WHEN f.cycle_id = p.cycle_id THEN 'fresh' WHEN f.cycle_id IS NOT NULL THEN 'cached' ELSE 'none' END
           AS source
  FROM polled p ASOF LEFT JOIN fetches f ON p.cycle_id >= f.cycle_id
)"""

# Each meter's HWM walked through its cycles in order, then the hours each step published.
REPLAY_CTES = """
cyc AS (
  SELECT meter, cycle_id, row_number() OVER (PARTITION BY meter ORDER BY cycle_id) AS k
  FROM (SELECT DISTINCT meter, cycle_id FROM dd)
), ddk AS (
  SELECT dd.*, cyc.k FROM dd JOIN cyc USING (meter, cycle_id)
), steps AS (
  SELECT meter, max(k) AS n FROM cyc GROUP BY meter
), walk(meter, k, hwm) AS (
  SELECT s.meter, 0, p.hwm FROM steps s LEFT JOIN progress p USING (meter)
  UNION ALL
  SELECT w.meter, w.k + 1,
         coalesce((
           SELECT max(d.hour_start) FROM ddk d
           WHERE d.meter = w.meter AND d.k = w.k + 1 AND NOT d.is_estimated
             AND (w.hwm IS NULL OR d.hour_start > w.hwm)
             AND d.hour_start < coalesce((
               SELECT min(e.hour_start) FROM ddk e
               WHERE e.meter = w.meter AND e.k = w.k + 1 AND e.is_estimated
                 AND (w.hwm IS NULL OR e.hour_start > w.hwm)), TIMESTAMP '9999-12-31')
         ), w.hwm)
  FROM walk w JOIN steps s ON s.meter = w.meter
  WHERE w.k < s.n
), moved AS (
  SELECT a.meter, c.cycle_id, a.hwm AS before, b.hwm AS after
  FROM walk a JOIN walk b ON a.meter = b.meter AND b.k = a.k + 1
  JOIN cyc c ON c.meter = b.meter AND c.k = b.k
  WHERE b.hwm IS NOT NULL AND (a.hwm IS NULL OR b.hwm > a.hwm)
), published AS (
  SELECT d.meter, d.hour_start, d.cycle_id, d.usage, d.total, d.serial, d.is_estimated,
         CAST(round(CAST(d.usage AS DECIMAL(20,0)) * (e.clean_rate + e.waste_rate) * 0.001, 6) AS DECIMAL(18,6))
           AS cost
  FROM ddk d JOIN moved m ON m.meter = d.meter AND m.cycle_id = d.cycle_id
  LEFT JOIN eff e ON e.cycle_id = d.cycle_id
  WHERE (m.before IS NULL OR d.hour_start > m.before) AND d.hour_start <= m.after
)"""

PUBLISHED_CTES = "WITH RECURSIVE" + READINGS_CTES + "," + PROGRESS_CTES + "," + TARIFF_CTES + "," + REPLAY_CTES

REPLAY_FINAL_HOURS_SQL = PUBLISHED_CTES + """
SELECT meter, hour_start, cycle_id, usage, total, cost FROM published"""

HOURLY_COST_SQL = PUBLISHED_CTES + """
SELECT meter, hour_start, cycle_id, usage, cost FROM published"""

# Published hours with the cost they would have at the tariff in force when the water was used.
TARIFF_CHANGE_CORRECTIONS_SQL = PUBLISHED_CTES + """, dated AS (
  SELECT *, CAST(strftime(hour_start, '%Y%m%d%H') AS BIGINT) AS hour_id FROM published WHERE cost IS NOT NULL
), in_force AS (
  SELECT d.*, coalesce(f.cycle_id, o.cycle_id) AS tariff_cycle_id,
         coalesce(f.clean_rate + f.waste_rate, o.clean_rate + o.waste_rate) AS right_rate
  FROM dated d ASOF LEFT JOIN fetches f ON d.hour_id >= f.cycle_id
  CROSS JOIN (SELECT * FROM fetches ORDER BY cycle_id LIMIT 1) o
), corrected AS (
  SELECT *, CAST(round(CAST(usage AS DECIMAL(20,0)) * right_rate * 0.001, 6) AS DECIMAL(18,6)) AS right_cost
  FROM in_force
)
SELECT meter, hour_start, cycle_id, tariff_cycle_id, usage, cost, right_cost,
       CAST(right_cost - cost AS DECIMAL(19,6)) AS difference
FROM corrected WHERE right_cost <> cost"""

DEDUPLICATED_HOURS_SQL = "WITH" + READINGS_CTES + """
SELECT meter, cycle_id, hour_start, usage, total, is_estimated, serial, copies FROM dd"""

PROGRESS_SCAN_SQL = "WITH" + PROGRESS_CTES + """
SELECT meter, hwm, last_push_at, last_total, status FROM progress"""

EFFECTIVE_TARIFF_SQL = "WITH" + TARIFF_CTES + """
SELECT cycle_id, tariff_cycle_id, clean_rate, waste_rate, water_fixed, waste_fixed, source FROM eff"""

DAILY_CHARGES_SQL = "WITH" + TARIFF_CTES + """
SELECT cycle_id, CAST(clean_rate + waste_rate AS DECIMAL(13,6)) AS rate_per_m3,
       CAST(round(water_fixed / 365, 4) AS DECIMAL(12,4)) AS water_per_day,
       CAST(round(waste_fixed / 365, 4) AS DECIMAL(12,4)) AS waste_per_day
FROM eff WHERE source <> 'none'"""

TARIFF_CHANGE_LOG_SQL = "WITH" + TARIFF_CTES + """,
priced AS (
  SELECT *, lag(clean_rate) OVER w AS p_clean, lag(waste_rate) OVER w AS p_waste,
         lag(water_fixed) OVER w AS p_water, lag(waste_fixed) OVER w AS p_wfix,
         row_number() OVER w AS rn
  FROM eff WHERE source <> 'none' WINDOW w AS (ORDER BY cycle_id)
)
SELECT cycle_id, CASE WHEN rn > 1 THEN CAST(p_clean + p_waste AS DECIMAL(13,6)) END AS old_rate,
       CAST(clean_rate + waste_rate AS DECIMAL(13,6)) AS new_rate
FROM priced
WHERE rn = 1 OR clean_rate <> p_clean OR waste_rate <> p_waste OR water_fixed <> p_water OR waste_fixed <> p_wfix"""

# Cycle-scoped selection at the first poll cycle.
FIRST_CYCLE_CTES = """,
first_cycle AS (SELECT min(cycle_id) AS c FROM usage_responses),
c_rows AS (
  SELECT d.* FROM dd d, first_cycle f WHERE d.cycle_id = f.c
), c_after AS (
  SELECT r.* FROM c_rows r LEFT JOIN progress p USING (meter)
  WHERE p.hwm IS NULL OR r.hour_start > p.hwm
), c_first_est AS (
  SELECT meter, min(hour_start) AS fe FROM c_after WHERE is_estimated GROUP BY meter
), c_new AS (
  SELECT a.* FROM c_after a LEFT JOIN c_first_est f USING (meter)
  WHERE f.fe IS NULL OR a.hour_start < f.fe
)"""

AFTER_HIGH_WATER_MARK_SQL = "WITH" + READINGS_CTES + "," + PROGRESS_CTES + FIRST_CYCLE_CTES + """
SELECT meter, hour_start, usage, total, is_estimated, serial FROM c_after"""

NEW_FINAL_HOURS_SQL = "WITH" + READINGS_CTES + "," + PROGRESS_CTES + "," + TARIFF_CTES + FIRST_CYCLE_CTES + """
SELECT n.meter, n.hour_start, n.usage, n.total,
       CAST(round(CAST(n.usage AS DECIMAL(20,0)) * (e.clean_rate + e.waste_rate) * 0.001, 6) AS DECIMAL(18,6)) AS cost
FROM c_new n LEFT JOIN eff e ON e.cycle_id = n.cycle_id"""

FINAL_PREFIX_SQL = "WITH" + READINGS_CTES + """,
fe AS (
  SELECT meter, cycle_id, min(hour_start) FILTER (WHERE is_estimated) AS first_est FROM dd GROUP BY meter, cycle_id
), held AS (
  SELECT d.meter, d.cycle_id, count(*) FILTER (WHERE NOT d.is_estimated AND d.hour_start > f.first_est) AS held
  FROM dd d JOIN fe f USING (meter, cycle_id) GROUP BY d.meter, d.cycle_id
)
SELECT d.meter, d.cycle_id, d.hour_start, d.usage, d.total, CAST(h.held AS BIGINT) AS held
FROM dd d JOIN fe f USING (meter, cycle_id) JOIN held h USING (meter, cycle_id)
WHERE NOT EXISTS (SELECT 1 FROM dd e WHERE e.meter = d.meter AND e.cycle_id = d.cycle_id
                  AND e.is_estimated AND e.hour_start <= d.hour_start)"""
