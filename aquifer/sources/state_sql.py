"""Reference SQL (DuckDB dialect) for the cached tariffs of the state documents."""

from aquifer.plans.replay_sql import PROGRESS_CTES

ISO = "'^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:\\d{2})?$'"


def _figure(name: str, dtype: str) -> str:
    path = f"'$.tariff.{name}'"
    return f"""CASE WHEN json_type(body, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 THEN TRY_CAST(json_extract(body, {path}) AS {dtype})
                 WHEN json_type(body, {path}) = 'VARCHAR'
                 THEN TRY_CAST(trim(json_extract_string(body, {path})) AS {dtype}) END"""


TARIFF_SCAN_SQL = f"""
WITH docs AS (
  SELECT file_name, body FROM state_files
  WHERE file_name LIKE '%.json' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.tariff') = 'OBJECT'
), figures AS (
  SELECT file_name,
         {_figure('clean_water_rate_per_m3', 'DECIMAL(12,6)')} AS clean_rate,
         {_figure('wastewater_rate_per_m3', 'DECIMAL(12,6)')} AS waste_rate,
         {_figure('water_fixed_per_year', 'DECIMAL(12,4)')} AS water_fixed,
         {_figure('wastewater_fixed_per_year', 'DECIMAL(12,4)')} AS waste_fixed,
         json_extract_string(body, '$.tariff.cached_at') AS raw_cached
  FROM docs
), flagged AS (
  SELECT *, clean_rate IS NOT NULL AND waste_rate IS NOT NULL AND water_fixed IS NOT NULL
            AND waste_fixed IS NOT NULL AS complete
  FROM figures
)
SELECT file_name,
       CASE WHEN complete THEN clean_rate END AS clean_rate, CASE WHEN complete THEN waste_rate END AS waste_rate,
       CASE WHEN complete THEN water_fixed END AS water_fixed, CASE WHEN complete THEN waste_fixed END AS waste_fixed,
       CASE WHEN regexp_matches(raw_cached, {ISO})
            THEN CASE WHEN regexp_matches(raw_cached, '(Z|[+-]\\d{{2}}:\\d{{2}})$')
                      THEN timezone('UTC', CAST(raw_cached AS TIMESTAMPTZ))
                      ELSE CAST(raw_cached AS TIMESTAMP) END END AS cached_at,
       complete
FROM flagged"""

__all__ = ["TARIFF_SCAN_SQL", "PROGRESS_CTES"]
