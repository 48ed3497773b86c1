-- One row per non-NULL custom event element: name, count, first and last.
SELECT external_id, CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') WHEN json_type(el, '$.name') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.name') AS VARCHAR) END AS name, CASE WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.count') AS BIGINT) END AS count, CASE WHEN json_type(el, '$.first') = 'VARCHAR' THEN json_extract_string(el, '$.first') WHEN json_type(el, '$.first') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.first') AS VARCHAR) END AS first, CASE WHEN json_type(el, '$.last') = 'VARCHAR' THEN json_extract_string(el, '$.last') WHEN json_type(el, '$.last') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.last') AS VARCHAR) END AS last
FROM (SELECT external_id, unnest(json_extract(rec, '$.custom_events[*]')) AS el FROM (${profile_record_ids}) WHERE json_type(rec, '$.custom_events') = 'ARRAY') WHERE json_type(el) = 'OBJECT'
