-- Per layout field and JSON type, records whose value the declared type cannot hold.
WITH r AS (SELECT rec FROM (${profile_records}) WHERE rec IS NOT NULL),
f AS (
  SELECT * FROM (VALUES ('apps', 'array'), ('campaigns_received', 'array'), ('canvases_received', 'array'),
    ('custom_attributes', 'object'), ('custom_events', 'array'), ('devices', 'array'), ('purchases', 'array'),
    ('push_tokens', 'array'), ('random_bucket', 'integer'), ('total_revenue', 'number'),
    ('user_aliases', 'array')) t(field, kind)
), v AS (
  SELECT f.field, f.kind, json_type(r.rec, '$.' || f.field) AS jt FROM r, f
), typed AS (
  SELECT field, kind, jt,
         CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'ARRAY' THEN 'array'
              WHEN jt = 'OBJECT' THEN 'object' WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' END AS json_type
  FROM v WHERE jt IS NOT NULL AND jt <> 'NULL'
)
SELECT field, json_type, count(*) AS n_records FROM typed
WHERE (kind = 'array' AND json_type <> 'array') OR (kind = 'object' AND json_type <> 'object')
   OR (kind = 'integer' AND jt NOT IN ('BIGINT', 'UBIGINT')) OR (kind = 'number' AND json_type <> 'number')
GROUP BY field, json_type
