-- Attribute members lifted to columns; NULL when custom_attributes is not an object.
SELECT external_id, CASE WHEN json_type(rec, '$.custom_attributes') = 'OBJECT' THEN CASE WHEN json_type(rec, '$.custom_attributes.zip_code') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.zip_code') WHEN json_type(rec, '$.custom_attributes.zip_code') = 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.custom_attributes.zip_code') AS VARCHAR) END END AS zip_code, CASE WHEN json_type(rec, '$.custom_attributes') = 'OBJECT' THEN CASE WHEN json_type(rec, '$.custom_attributes.source_first') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.source_first') WHEN json_type(rec, '$.custom_attributes.source_first') = 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.custom_attributes.source_first') AS VARCHAR) END END AS source_first, CASE WHEN json_type(rec, '$.custom_attributes') = 'OBJECT' THEN CASE WHEN json_type(rec, '$.custom_attributes.source_recent') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.source_recent') WHEN json_type(rec, '$.custom_attributes.source_recent') = 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.custom_attributes.source_recent') AS VARCHAR) END END AS source_recent, CASE WHEN json_type(rec, '$.custom_attributes') = 'OBJECT' THEN CASE WHEN json_type(rec, '$.custom_attributes.email_permission_status') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.email_permission_status') WHEN json_type(rec, '$.custom_attributes.email_permission_status') = 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.custom_attributes.email_permission_status') AS VARCHAR) END END AS email_permission_status
FROM (${profile_record_ids})
