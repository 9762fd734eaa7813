"""Reference SQL (DuckDB dialect) for fetch windows, at the latest save of any state document."""

from aquifer.plans.replay_sql import PROGRESS_CTES

WINDOW_CTES = PROGRESS_CTES + """,
now_local AS (
  SELECT CAST(timezone('Europe/London', max(modified_at)) AS DATE) AS today FROM state_files
), win AS (
  SELECT m.meter, m.chunk_days, p.hwm, n.today AS window_end, n.today - 6 AS horizon,
         CASE WHEN p.hwm IS NULL THEN greatest(n.today - (m.backfill_days - 1), n.today - 6)
              ELSE greatest(CAST(timezone('Europe/London', timezone('UTC', p.hwm)) AS DATE), n.today - 6) END
           AS window_start,
         CASE WHEN p.hwm IS NULL THEN false
              ELSE CAST(timezone('Europe/London', timezone('UTC', p.hwm)) AS DATE) < n.today - 6 END AS gap
  FROM meters m LEFT JOIN progress p USING (meter), now_local n
)"""

FETCH_WINDOWS_SQL = "WITH" + WINDOW_CTES + """
SELECT meter, window_start, window_end, horizon, gap FROM win"""

DATE_CHUNKS_SQL = "WITH" + WINDOW_CTES + """,
sized AS (SELECT meter, window_start, window_end, greatest(chunk_days, 1) AS n FROM win WHERE window_start <= window_end),
steps AS (
  SELECT meter, window_start, window_end, n,
         unnest(range(0, CAST(floor(date_diff('day', window_start, window_end) / n) AS BIGINT) + 1)) AS k
  FROM sized
)
SELECT meter, CAST(k AS INTEGER) AS chunk_no, CAST(window_start + CAST(k * n AS INTEGER) AS DATE) AS chunk_start,
       least(CAST(window_start + CAST(k * n + n - 1 AS INTEGER) AS DATE), window_end) AS chunk_end
FROM steps"""

UNRECOVERABLE_GAPS_SQL = "WITH" + WINDOW_CTES + """
SELECT meter, hwm, window_start AS resume_date,
       CAST(greatest(floor((epoch_us(timezone('Europe/London', CAST(window_start AS TIMESTAMP))) - epoch_us(hwm))
                           / 3600000000.0) - 1, 0) AS BIGINT) AS lost_hours
FROM win WHERE gap"""
