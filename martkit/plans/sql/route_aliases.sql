-- Each record's non-empty alias list as JSON text of {alias_label, alias_name} objects (members
-- read as text, NULL members kept as null, non-object elements as null); otherwise NULL.
WITH r AS (
  SELECT line_id, pos, external_id, rec,
         CASE WHEN json_type(rec, '$.user_aliases') = 'ARRAY' THEN json_extract(rec, '$.user_aliases[*]') END AS els
  FROM (${profile_record_ids})
)
SELECT external_id,
       CASE WHEN len(els) > 0 THEN CAST(to_json(list_transform(els, lambda a: CASE WHEN json_type(a) = 'OBJECT' THEN
           {'alias_label': CASE WHEN json_type(a, '$.alias_label') = 'VARCHAR' THEN json_extract_string(a, '$.alias_label')
                                WHEN json_type(a, '$.alias_label') = 'NULL' THEN NULL
                                ELSE CAST(json_extract(a, '$.alias_label') AS VARCHAR) END,
            'alias_name': CASE WHEN json_type(a, '$.alias_name') = 'VARCHAR' THEN json_extract_string(a, '$.alias_name')
                               WHEN json_type(a, '$.alias_name') = 'NULL' THEN NULL
                               ELSE CAST(json_extract(a, '$.alias_name') AS VARCHAR) END} END)) AS VARCHAR) END
         AS user_aliases
FROM r
