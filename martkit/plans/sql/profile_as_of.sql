-- The profile records of 2025-06-30: as the current profiles, but from exports dated until then.
WITH c AS (
  SELECT *, TRY_CAST(regexp_extract(source_path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt
  FROM (${profile_compact}) WHERE external_id IS NOT NULL
)
SELECT external_id, dt, line_id, email, created_at, random_bucket, total_revenue, zip_code, n_campaigns, n_events
FROM (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY dt DESC, line_id DESC, pos DESC) AS rk FROM c WHERE dt <= DATE '2025-06-30')
WHERE rk = 1
