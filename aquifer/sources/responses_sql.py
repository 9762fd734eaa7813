"""Reference SQL (DuckDB dialect) for the response scans and audits; times come out as UTC."""

USAGE_RESPONSE_SCAN_SQL = """
SELECT meter, cycle_id, chunk_start, any_value(chunk_end) AS chunk_end,
       timezone('UTC', any_value(requested_at)) AS requested_at,
       any_value(is_error) AS is_error, any_value(is_data_available) AS is_data_available,
       CAST(max(coalesce(len(lines), 0)) AS INTEGER) AS n_lines, CAST(count(*) AS INTEGER) AS copies,
       timezone('UTC', min(landed_at)) AS first_landed_at
FROM usage_responses GROUP BY meter, cycle_id, chunk_start"""

REASON = """CASE WHEN is_error THEN 'error' WHEN NOT is_data_available THEN 'no_data'
                 WHEN coalesce(len(lines), 0) = 0 THEN 'no_lines' END"""

VALID_RESPONSES_SQL = f"""
SELECT meter, cycle_id, chunk_start, reason IS NULL AS valid, reason FROM (
  SELECT DISTINCT meter, cycle_id, chunk_start, {REASON} AS reason FROM usage_responses)"""

CLIPPED_WINDOW_GUARD_SQL = f"""
SELECT DISTINCT meter, cycle_id, chunk_start, CAST(len(lines) AS INTEGER) AS n_lines,
       CAST(timezone('Europe/London', requested_at) AS DATE) - 6 AS horizon,
       NOT (chunk_start < CAST(timezone('Europe/London', requested_at) AS DATE) - 6
            AND len(lines) < (date_diff('day', chunk_start, chunk_end) + 1) * 24 - 3) AS kept
FROM usage_responses WHERE {REASON} IS NULL"""

HOURLY_READINGS_SQL = f"""
WITH usable AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter, cycle_id, chunk_start ORDER BY landed_at) AS copy_no
    FROM usage_responses) WHERE copy_no = 1 AND {REASON} IS NULL
), lined AS (
  SELECT meter, cycle_id, chunk_start, unnest(lines) AS l, unnest(range(len(lines))) AS pos FROM usable
)
SELECT meter, cycle_id, chunk_start, CAST(pos AS INTEGER) AS pos,
       make_timestamp(epoch_us(timezone('Europe/London', CAST(chunk_start AS TIMESTAMP))) + pos * 3600000000)
         AS hour_start,
       CAST(trunc(l.usage) AS BIGINT) AS usage, CAST(trunc(l.read) AS BIGINT) AS total,
       coalesce(l.is_estimated, false) AS is_estimated, nullif(l.serial, '') AS serial, l.label AS label
FROM lined"""

LATE_LANDING_AUDIT_SQL = """
SELECT meter, cycle_id, chunk_start, timezone('UTC', requested_at) AS requested_at,
       timezone('UTC', first_landed_at) AS first_landed_at,
       CAST(trunc((epoch_us(first_landed_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS delay_s
FROM (SELECT meter, cycle_id, chunk_start, any_value(requested_at) AS requested_at,
             min(landed_at) AS first_landed_at
      FROM usage_responses GROUP BY 1, 2, 3)
WHERE epoch_us(first_landed_at) - epoch_us(requested_at) > CAST(3600000000 AS BIGINT)"""

DELIVERY_QUALITY_BY_ACCOUNT_SQL = f"""
WITH per_response AS (
  SELECT account, meter, cycle_id, chunk_start, count(*) AS n, any_value({REASON}) AS reason
  FROM usage_responses GROUP BY 1, 2, 3, 4
)
SELECT account, CAST(sum(n) AS BIGINT) AS rows, count(*) AS responses, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE reason = 'error') AS errors, count(*) FILTER (WHERE reason = 'no_data') AS no_data,
       count(*) FILTER (WHERE reason = 'no_lines') AS no_lines, count(DISTINCT meter) AS meters
FROM per_response GROUP BY account"""

MISSED_POLLS_SQL = """
WITH polls AS (SELECT DISTINCT meter, cycle_id FROM usage_responses),
span AS (
  SELECT meter, strptime(CAST(min(cycle_id) AS VARCHAR), '%Y%m%d%H') AS a,
         strptime(CAST(max(cycle_id) AS VARCHAR), '%Y%m%d%H') AS b
  FROM polls GROUP BY meter
), expected AS (
  SELECT meter, CAST(strftime(h, '%Y%m%d%H') AS BIGINT) AS cycle_id
  FROM span, LATERAL (SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS h)
)
SELECT meter, cycle_id FROM expected EXCEPT SELECT meter, cycle_id FROM polls"""
