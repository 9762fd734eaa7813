"""Reference SQL (DuckDB dialect) for label parsing."""

ENTRY_CTES = """
label_parts AS (
  SELECT meter, account, unnest(string_split(coalesce(extra_labels, ''), ',')) AS raw,
         unnest(range(1, len(string_split(coalesce(extra_labels, ''), ',')) + 1)) AS i
  FROM meters
), label_entries AS (
  SELECT meter, account, i, trim(raw) AS e FROM label_parts WHERE trim(raw) <> ''
), label_pairs AS (
  SELECT meter, i, trim(split_part(e, '=', 1)) AS k, trim(substr(e, strpos(e, '=') + 1)) AS v
  FROM label_entries WHERE strpos(e, '=') > 0
)"""

SERIES_LABELS_SQL = "WITH" + ENTRY_CTES + """,
label_order AS (
  SELECT meter, 0 AS i, 'meter' AS k, meter AS v FROM meters
  UNION ALL SELECT meter, 0, 'account', account FROM meters
  UNION ALL SELECT meter, i, k, v FROM label_pairs
), label_last AS (
  SELECT meter, k, v, row_number() OVER (PARTITION BY meter, k ORDER BY i DESC) AS rn FROM label_order
)
SELECT meter, k AS label, v AS value FROM label_last WHERE rn = 1 AND k <> '__name__'"""

LABEL_OVERRIDE_AUDIT_SQL = "WITH" + ENTRY_CTES + """,
label_keyed AS (SELECT meter, k, count(*) OVER (PARTITION BY meter, k) AS n FROM label_pairs),
label_issues AS (
  SELECT meter, 'malformed' AS issue FROM label_entries WHERE strpos(e, '=') = 0
  UNION ALL SELECT meter, 'repeated_key' FROM label_keyed WHERE n > 1
  UNION ALL SELECT meter, 'overrides_meter' FROM label_pairs WHERE k = 'meter'
  UNION ALL SELECT meter, 'overrides_account' FROM label_pairs WHERE k = 'account'
  UNION ALL SELECT meter, 'reserved_name' FROM label_pairs WHERE k = '__name__'
)
SELECT meter, issue, CAST(count(*) AS INTEGER) AS count FROM label_issues GROUP BY meter, issue"""
