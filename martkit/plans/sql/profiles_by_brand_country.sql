-- Records, distinct users and revenue per (brand, country) of the parsed export.
WITH r AS (
  SELECT external_id,
         CASE WHEN contains(source_path, 'xxx') THEN 'type1' WHEN contains(source_path, 'yyy') THEN 'type2'
              WHEN contains(source_path, 'zzz') THEN 'type3' END AS brand,
         CASE WHEN json_type(rec, '$.country') = 'VARCHAR' THEN json_extract_string(rec, '$.country')
              WHEN json_type(rec, '$.country') = 'NULL' THEN NULL
              ELSE CAST(json_extract(rec, '$.country') AS VARCHAR) END AS country,
         CASE WHEN json_type(rec, '$.total_revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(rec, '$.total_revenue') AS DOUBLE) END AS revenue
  FROM (${profile_record_ids}))
SELECT brand, country, count(*) AS n_records, count(DISTINCT external_id) AS n_users, sum(revenue) AS revenue
FROM r GROUP BY brand, country
