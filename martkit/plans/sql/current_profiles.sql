-- Per non-NULL external_id, the record of the latest export date, then largest line id, then the
-- last position within its line.
WITH c AS (
  SELECT *, TRY_CAST(regexp_extract(source_path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt
  FROM (${profile_compact}) WHERE external_id IS NOT NULL
)
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY dt DESC, line_id DESC, pos DESC) AS rk FROM c)
WHERE rk = 1
