-- Every parsed record with its line, position in the line and compact view: text fields keep
-- non-string JSON as text, integer and number fields are NULL unless the JSON value is of that kind,
-- arrays are counted with their NULL elements.
SELECT line_id, pos, source_path, rec, external_id,
       CASE WHEN json_type(rec, '$.email') = 'VARCHAR' THEN json_extract_string(rec, '$.email')
            WHEN json_type(rec, '$.email') = 'NULL' THEN NULL
            ELSE CAST(json_extract(rec, '$.email') AS VARCHAR) END AS email,
       CASE WHEN json_type(rec, '$.created_at') = 'VARCHAR' THEN json_extract_string(rec, '$.created_at')
            WHEN json_type(rec, '$.created_at') = 'NULL' THEN NULL
            ELSE CAST(json_extract(rec, '$.created_at') AS VARCHAR) END AS created_at,
       CASE WHEN json_type(rec, '$.random_bucket') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(rec, '$.random_bucket') AS BIGINT) END AS random_bucket,
       CASE WHEN json_type(rec, '$.total_revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(rec, '$.total_revenue') AS DOUBLE) END AS total_revenue,
       CASE WHEN json_type(rec, '$.custom_attributes') <> 'OBJECT' THEN NULL
            WHEN json_type(rec, '$.custom_attributes.zip_code') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.zip_code')
            WHEN json_type(rec, '$.custom_attributes.zip_code') = 'NULL' THEN NULL
            ELSE CAST(json_extract(rec, '$.custom_attributes.zip_code') AS VARCHAR) END AS zip_code,
       CASE WHEN json_type(rec, '$.campaigns_received') = 'ARRAY'
            THEN CAST(json_array_length(rec, '$.campaigns_received') AS INTEGER) END AS n_campaigns,
       CASE WHEN json_type(rec, '$.custom_events') = 'ARRAY'
            THEN CAST(json_array_length(rec, '$.custom_events') AS INTEGER) END AS n_events
FROM (${profile_record_ids})
