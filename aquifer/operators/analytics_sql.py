"""Reference SQL (DuckDB dialect) for the reports over published hours."""

from aquifer.plans.replay_sql import PUBLISHED_CTES, READINGS_CTES

LOCAL = "timezone('Europe/London', timezone('UTC', {}))"
DAY = "CAST(" + LOCAL.format("hour_start") + " AS DATE)"
CLOCK = "hour(" + LOCAL.format("hour_start") + ")"

WITH_TENANT = PUBLISHED_CTES + """,
pt AS (SELECT p.*, m.tenant FROM published p JOIN meters m USING (meter))"""

DAILY_USAGE_BY_TENANT_SQL = WITH_TENANT + f"""
SELECT tenant, {DAY} AS day, CAST(coalesce(sum(usage), 0) AS BIGINT) AS litres, count(DISTINCT meter) AS meters,
       count(*) AS hours
FROM pt GROUP BY tenant, day"""

HOURLY_USAGE_PROFILE_SQL = WITH_TENANT + f"""
SELECT tenant, CAST({CLOCK} AS INTEGER) AS hour_of_day, avg(usage) AS avg_litres, count(*) AS rows
FROM pt GROUP BY tenant, hour_of_day"""

DAILY_BILL_PER_METER_SQL = PUBLISHED_CTES + f""",
days AS (
  SELECT meter, {DAY} AS day, count(*) AS hours, count(cost) AS priced_hours,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(22,6)) AS volumetric, max(cycle_id) AS cycle_id
  FROM published GROUP BY meter, day
), standing AS (
  SELECT cycle_id, CAST(round(water_fixed / 365, 4) AS DECIMAL(12,4)) + CAST(round(waste_fixed / 365, 4) AS DECIMAL(12,4))
           AS standing
  FROM eff WHERE source <> 'none'
)
SELECT d.meter, d.day, d.hours, d.priced_hours, d.volumetric, CAST(s.standing AS DECIMAL(13,4)) AS standing,
       CAST(d.volumetric + s.standing AS DECIMAL(23,6)) AS total
FROM days d LEFT JOIN standing s USING (cycle_id)"""

TOP_CONSUMERS_SQL = WITH_TENANT + f""",
litres AS (SELECT tenant, {DAY} AS day, meter, CAST(sum(usage) AS BIGINT) AS litres FROM pt GROUP BY 1, 2, 3),
by_rank AS (
  SELECT *, row_number() OVER (PARTITION BY tenant, day ORDER BY litres DESC NULLS LAST, meter) AS rank FROM litres
)
SELECT tenant, day, CAST(rank AS INTEGER) AS rank, meter, litres FROM by_rank WHERE rank <= 10"""

NIGHT_FLOW_LEAK_CANDIDATES_SQL = PUBLISHED_CTES + f""",
night AS (SELECT meter, {DAY} AS day, {CLOCK} AS clock, usage FROM published WHERE {CLOCK} IN (1, 2, 3, 4))
SELECT meter, day, CAST(min(usage) AS BIGINT) AS min_night, CAST(sum(usage) AS BIGINT) AS sum_night
FROM night GROUP BY meter, day
HAVING count(DISTINCT clock) = 4 AND count(*) FILTER (WHERE usage >= 1) = count(*)"""

METER_SWAPS_SQL = "WITH" + READINGS_CTES + """,
latest AS (
  SELECT meter, hour_start, serial, total,
         row_number() OVER (PARTITION BY meter, hour_start ORDER BY cycle_id DESC) AS rn
  FROM dd WHERE NOT is_estimated AND serial IS NOT NULL
), seq AS (
  SELECT meter, hour_start, serial AS new_serial, total AS new_total,
         lag(serial) OVER (PARTITION BY meter ORDER BY hour_start) AS old_serial,
         lag(total) OVER (PARTITION BY meter ORDER BY hour_start) AS old_total
  FROM latest WHERE rn = 1
)
SELECT meter, hour_start, old_serial, new_serial, old_total, new_total
FROM seq WHERE old_serial IS NOT NULL AND old_serial <> new_serial"""

DIAL_USAGE_MISMATCH_SQL = PUBLISHED_CTES + """
SELECT p.meter, p.hour_start, p.usage, p.total - q.total AS dial_delta
FROM published p JOIN published q ON q.meter = p.meter AND q.hour_start = p.hour_start - INTERVAL 1 HOUR
WHERE p.total IS NULL OR q.total IS NULL OR (p.total - q.total) IS DISTINCT FROM p.usage"""

ESTIMATE_ACCURACY_SQL = PUBLISHED_CTES + """,
seen AS (
  SELECT p.meter, p.hour_start, p.usage AS final, d.usage AS est_usage, d.cycle_id AS est_cycle,
         row_number() OVER (PARTITION BY p.meter, p.hour_start ORDER BY d.cycle_id DESC) AS rn,
         count(*) OVER (PARTITION BY p.meter, p.hour_start) AS n
  FROM published p JOIN dd d ON d.meter = p.meter AND d.hour_start = p.hour_start
  WHERE d.is_estimated AND d.cycle_id < p.cycle_id
)
SELECT meter, hour_start, est_usage AS estimate, final, est_usage - final AS error, n AS cycles_estimated
FROM seen WHERE rn = 1"""

FINAL_VALUE_REVISIONS_SQL = PUBLISHED_CTES + """,
revised AS (
  SELECT p.meter, p.hour_start, p.cycle_id AS published_cycle, p.usage AS published_usage, p.total AS published_total,
         d.cycle_id AS revised_cycle, d.usage AS revised_usage, d.total AS revised_total,
         row_number() OVER (PARTITION BY p.meter, p.hour_start ORDER BY d.cycle_id) AS rn
  FROM published p JOIN dd d ON d.meter = p.meter AND d.hour_start = p.hour_start
  WHERE NOT d.is_estimated AND d.cycle_id > p.cycle_id
    AND (d.usage IS DISTINCT FROM p.usage OR d.total IS DISTINCT FROM p.total)
)
SELECT meter, hour_start, published_cycle, published_usage, published_total, revised_cycle, revised_usage, revised_total
FROM revised WHERE rn = 1"""

PUBLISHED_HOUR_GAPS_SQL = PUBLISHED_CTES + """,
seq AS (SELECT meter, hour_start, lead(hour_start) OVER (PARTITION BY meter ORDER BY hour_start) AS next_hour FROM published)
SELECT meter, hour_start + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(next_hour) - epoch_us(hour_start)) / 3600000000 - 1 AS BIGINT) AS hours
FROM seq WHERE next_hour IS NOT NULL AND next_hour > hour_start + INTERVAL 1 HOUR"""

ACCOUNTS_IN_DEBT_SQL = """
WITH latest AS (
  SELECT account, cycle_id, current_balance AS balance,
         row_number() OVER (PARTITION BY account ORDER BY cycle_id DESC, fetched_at DESC) AS rn
  FROM account_fetches WHERE current_balance IS NOT NULL
), covered AS (SELECT account, count(*) AS meters FROM meters GROUP BY account)
SELECT l.account, l.cycle_id, l.balance, CAST(coalesce(c.meters, 0) AS BIGINT) AS meters
FROM latest l LEFT JOIN covered c USING (account) WHERE l.rn = 1 AND l.balance < 0"""

COUNTER_INCREASE_SQL = PUBLISHED_CTES + """,
dial_steps AS (
  SELECT meter, hour_start, total, lag(total) OVER (PARTITION BY meter ORDER BY hour_start) AS prev,
         row_number() OVER (PARTITION BY meter ORDER BY hour_start) AS rn
  FROM published
), contrib AS (
  SELECT meter, hour_start,
         CASE WHEN rn = 1 THEN 0 WHEN total - prev >= 0 THEN total - prev ELSE total END AS inc
  FROM dial_steps
)
SELECT meter, hour_start AS bucket_start, CAST(coalesce(sum(inc), 0) AS BIGINT) AS increase,
       coalesce(sum(inc), 0) / 3600.0 AS per_second
FROM contrib GROUP BY meter, hour_start"""

COUNTER_INCREASE_DAILY_SQL = PUBLISHED_CTES + f""",
dial_steps AS (
  SELECT meter, hour_start, total, lag(total) OVER (PARTITION BY meter ORDER BY hour_start) AS prev,
         row_number() OVER (PARTITION BY meter ORDER BY hour_start) AS rn
  FROM published
), contrib AS (
  SELECT meter, {DAY} AS day,
         CASE WHEN rn = 1 THEN 0 WHEN total - prev >= 0 THEN total - prev ELSE total END AS inc
  FROM dial_steps
), bounds AS (
  SELECT meter, day, CAST(coalesce(sum(inc), 0) AS BIGINT) AS increase,
         timezone('Europe/London', CAST(day AS TIMESTAMP)) AS a,
         timezone('Europe/London', CAST(day + 1 AS TIMESTAMP)) AS b
  FROM contrib GROUP BY meter, day
)
SELECT meter, timezone('UTC', a) AS bucket_start, increase,
       increase / ((epoch_us(b) - epoch_us(a)) / 1000000.0) AS per_second
FROM bounds"""

FEED_PROFILE_SQL = "WITH" + READINGS_CTES + """
SELECT meter, cycle_id, count(*) AS n, count(*) FILTER (WHERE NOT is_estimated) AS n_final,
       count(*) FILTER (WHERE is_estimated) AS n_estimated, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       min(hour_start) FILTER (WHERE is_estimated) AS first_estimated,
       list(hour_start ORDER BY hour_start)[1:3] AS head,
       list_reverse(list(hour_start ORDER BY hour_start DESC)[1:3]) AS tail
FROM dd GROUP BY meter, cycle_id"""

BATCH_SERIAL_SQL = PUBLISHED_CTES + """,
last_hour AS (
  SELECT meter, cycle_id, serial, row_number() OVER (PARTITION BY meter, cycle_id ORDER BY hour_start DESC) AS rn,
         count(*) OVER (PARTITION BY meter, cycle_id) AS hours
  FROM published
)
SELECT meter, cycle_id, serial, hours FROM last_hour WHERE rn = 1"""

PUSH_SUMMARY_SQL = PUBLISHED_CTES + """,
batches AS (
  SELECT meter, cycle_id, count(*) AS hours, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
         count(*) * 2 + count(cost) AS hourly
  FROM published GROUP BY meter, cycle_id
), last_dial AS (
  SELECT meter, cycle_id, total AS last_total,
         row_number() OVER (PARTITION BY meter, cycle_id ORDER BY hour_start DESC) AS rn
  FROM published
), balances AS (
  SELECT DISTINCT account, cycle_id FROM account_fetches WHERE current_balance IS NOT NULL
), snaps AS (
  SELECT DISTINCT r.meter, r.cycle_id,
         (CASE WHEN e.source <> 'none' THEN 4 ELSE 0 END) + (CASE WHEN b.account IS NOT NULL THEN 1 ELSE 0 END) AS snapshot
  FROM usage_responses r JOIN meters m USING (meter) LEFT JOIN eff e ON e.cycle_id = r.cycle_id
  LEFT JOIN balances b ON b.account = m.account AND b.cycle_id = r.cycle_id
)
SELECT b.meter, b.cycle_id, b.hours, b.first_hour, b.last_hour, l.last_total,
       CAST(b.hourly + coalesce(s.snapshot, 0) AS BIGINT) AS samples
FROM batches b JOIN last_dial l ON l.meter = b.meter AND l.cycle_id = b.cycle_id AND l.rn = 1
LEFT JOIN snaps s ON s.meter = b.meter AND s.cycle_id = b.cycle_id"""
