-- One row per non-NULL device element of each record.
SELECT external_id, CASE WHEN json_type(el, '$.device_id') = 'VARCHAR' THEN json_extract_string(el, '$.device_id') WHEN json_type(el, '$.device_id') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.device_id') AS VARCHAR) END AS device_id, CASE WHEN json_type(el, '$.model') = 'VARCHAR' THEN json_extract_string(el, '$.model') WHEN json_type(el, '$.model') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.model') AS VARCHAR) END AS model, CASE WHEN json_type(el, '$.os') = 'VARCHAR' THEN json_extract_string(el, '$.os') WHEN json_type(el, '$.os') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.os') AS VARCHAR) END AS os, CASE WHEN json_type(el, '$.career') = 'VARCHAR' THEN json_extract_string(el, '$.career') WHEN json_type(el, '$.career') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.career') AS VARCHAR) END AS career, CASE WHEN json_type(el, '$.ad_tracking_enabled') = 'VARCHAR' THEN json_extract_string(el, '$.ad_tracking_enabled') WHEN json_type(el, '$.ad_tracking_enabled') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.ad_tracking_enabled') AS VARCHAR) END AS ad_tracking_enabled, CASE WHEN json_type(el, '$.idfa') = 'VARCHAR' THEN json_extract_string(el, '$.idfa') WHEN json_type(el, '$.idfa') = 'NULL' THEN NULL ELSE CAST(json_extract(el, '$.idfa') AS VARCHAR) END AS idfa
FROM (SELECT external_id, unnest(json_extract(rec, '$.devices[*]')) AS el FROM (${profile_record_ids}) WHERE json_type(rec, '$.devices') = 'ARRAY') WHERE json_type(el) = 'OBJECT'
