-- Current, installed profiles with at least one push token enabled and non-empty, and how many.
WITH cur AS (SELECT external_id, rec FROM (${current_profiles})
             WHERE json_type(rec, '$.uninstalled_at') IS NULL OR json_type(rec, '$.uninstalled_at') = 'NULL'),
t AS (SELECT external_id, unnest(json_extract(rec, '$.push_tokens[*]')) AS tok FROM cur
      WHERE json_type(rec, '$.push_tokens') = 'ARRAY')
SELECT external_id, count(*) AS n_tokens FROM t
WHERE json_type(tok) = 'OBJECT' AND json_type(tok, '$.notifications_enabled') = 'BOOLEAN'
  AND CAST(json_extract(tok, '$.notifications_enabled') AS BOOLEAN)
  AND json_type(tok, '$.token') IS NOT NULL AND json_type(tok, '$.token') <> 'NULL'
  AND (CASE WHEN json_type(tok, '$.token') = 'VARCHAR' THEN json_extract_string(tok, '$.token')
            ELSE CAST(json_extract(tok, '$.token') AS VARCHAR) END) <> ''
GROUP BY external_id
