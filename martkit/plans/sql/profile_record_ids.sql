-- Every parsed record with its external_id read as text (non-string JSON values as JSON text).
SELECT line_id, source_path, rec, pos,
       CASE WHEN json_type(rec, '$.external_id') = 'VARCHAR' THEN json_extract_string(rec, '$.external_id')
            WHEN json_type(rec, '$.external_id') = 'NULL' THEN NULL
            ELSE CAST(json_extract(rec, '$.external_id') AS VARCHAR) END AS external_id
FROM (${profile_records})
