"""Reference SQL (DuckDB dialect) for the cycle-log reports; times come out as UTC."""

SCAN_CTES = """
scan AS (
  SELECT meter, cycle_id, any_value(run_id) AS run_id, timezone('UTC', any_value(started_at)) AS started_at,
         timezone('UTC', any_value(ended_at)) AS ended_at, any_value(ok) AS ok,
         any_value(samples_pushed) AS samples_pushed
  FROM cycle_log GROUP BY meter, cycle_id
)"""

CYCLE_LOG_SCAN_SQL = "WITH" + SCAN_CTES + """
SELECT meter, cycle_id, run_id, started_at, ended_at, ok, samples_pushed, ended_at IS NULL AS in_progress,
       CASE WHEN ended_at IS NOT NULL
            THEN CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) END AS duration_s
FROM scan"""

RUNS_CTES = SCAN_CTES + """,
finished AS (
  SELECT meter, run_id, ok,
         row_number() OVER (PARTITION BY meter, run_id ORDER BY ended_at DESC, cycle_id DESC) AS rn
  FROM scan WHERE ended_at IS NOT NULL
), started AS (
  SELECT meter, run_id, ended_at IS NULL AS open,
         row_number() OVER (PARTITION BY meter, run_id ORDER BY started_at DESC, cycle_id DESC) AS rn
  FROM scan
), runs AS (
  SELECT s.meter, s.run_id, max(s.started_at) AS last_attempt,
         max(s.ended_at) FILTER (WHERE s.ok) AS last_success, CAST(sum(s.samples_pushed) AS BIGINT) AS samples,
         count(*) FILTER (WHERE s.ok = false) AS failures, max(s.ended_at) AS last_end
  FROM scan s GROUP BY s.meter, s.run_id
), latest_run AS (
  SELECT *, row_number() OVER (PARTITION BY meter ORDER BY last_attempt DESC, run_id DESC) AS pick FROM runs
)"""

HEALTH_CTES = RUNS_CTES + """,
health AS (
  SELECT l.meter, l.run_id, CAST(CASE WHEN f.ok THEN 1 ELSE 0 END AS INTEGER) AS up, l.last_attempt, l.last_success,
       l.samples, l.failures, st.open AS in_progress, l.last_end + INTERVAL 3600 SECOND AS next_poll
FROM latest_run l
LEFT JOIN finished f ON f.meter = l.meter AND f.run_id = l.run_id AND f.rn = 1
JOIN started st ON st.meter = l.meter AND st.run_id = l.run_id AND st.rn = 1
WHERE l.pick = 1
)"""

CYCLE_HEALTH_SQL = "WITH" + HEALTH_CTES + """
SELECT meter, run_id, up, last_attempt, last_success, samples, failures, in_progress, next_poll FROM health"""

COLLECTOR_RESTARTS_SQL = "WITH" + SCAN_CTES + """
SELECT meter, run_id, CAST(row_number() OVER (PARTITION BY meter ORDER BY min(cycle_id), run_id) AS INTEGER) AS run_no,
       min(cycle_id) AS first_cycle, max(cycle_id) AS last_cycle, count(*) AS cycles,
       count(*) FILTER (WHERE ok = false) AS failures, count(*) FILTER (WHERE ended_at IS NULL) AS crashed,
       CAST(sum(samples_pushed) AS BIGINT) AS samples
FROM scan GROUP BY meter, run_id"""

CYCLE_FAILURE_STREAKS_SQL = "WITH" + SCAN_CTES + """,
marked AS (
  SELECT meter, cycle_id, coalesce(ok = false, false) AS failed,
         sum(CASE WHEN coalesce(ok = false, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY meter ORDER BY cycle_id ROWS UNBOUNDED PRECEDING) AS streak
  FROM scan
)
SELECT meter, min(cycle_id) AS first_cycle, max(cycle_id) AS last_cycle, count(*) AS cycles
FROM marked WHERE failed GROUP BY meter, streak"""
