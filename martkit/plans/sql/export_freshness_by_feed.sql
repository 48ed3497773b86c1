-- Per feed folder of the export: brand, latest export date, export days, files and lines.
WITH d AS (
  SELECT regexp_extract(source_path, '^(.*)/dt=\d{4}-\d{2}-\d{2}/[^/]*$', 1) AS feed_path,
         TRY_CAST(regexp_extract(source_path, '/dt=(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS dt, source_path
  FROM profile_lines)
SELECT feed_path,
       CASE WHEN contains(feed_path, 'xxx') THEN 'type1' WHEN contains(feed_path, 'yyy') THEN 'type2'
            WHEN contains(feed_path, 'zzz') THEN 'type3' END AS brand,
       max(dt) AS latest_dt, count(DISTINCT dt) AS n_export_days, count(DISTINCT source_path) AS n_files,
       count(*) AS n_lines
FROM d WHERE feed_path <> '' GROUP BY feed_path
