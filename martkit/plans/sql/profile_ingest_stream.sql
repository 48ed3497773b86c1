-- The staged profile records in the ingest view, with their source file.
SELECT external_id, email, created_at, random_bucket, total_revenue, zip_code, n_campaigns, n_events,
       CASE WHEN contains(source_path, 'xxx') THEN 'type1' WHEN contains(source_path, 'yyy') THEN 'type2'
            WHEN contains(source_path, 'zzz') THEN 'type3' END AS brand,
       source_path
FROM (${profile_compact})
