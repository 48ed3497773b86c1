-- Promoted attribute dates as UTC instants: ISO-8601 date, optional 'T' or space and time with an
-- optional fraction, optional 'Z' or +hh:mm offset (none means UTC); NULL becomes the epoch.
WITH a AS (
  SELECT external_id,
         CASE WHEN json_type(rec, '$.custom_attributes') <> 'OBJECT' THEN NULL
              WHEN json_type(rec, '$.custom_attributes.last_order_date') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.last_order_date')
              WHEN json_type(rec, '$.custom_attributes.last_order_date') = 'NULL' THEN NULL
              ELSE CAST(json_extract(rec, '$.custom_attributes.last_order_date') AS VARCHAR) END AS lo,
         CASE WHEN json_type(rec, '$.custom_attributes') <> 'OBJECT' THEN NULL
              WHEN json_type(rec, '$.custom_attributes.last_email_open_date') = 'VARCHAR' THEN json_extract_string(rec, '$.custom_attributes.last_email_open_date')
              WHEN json_type(rec, '$.custom_attributes.last_email_open_date') = 'NULL' THEN NULL
              ELSE CAST(json_extract(rec, '$.custom_attributes.last_email_open_date') AS VARCHAR) END AS leo
  FROM (${profile_record_ids})
)
SELECT external_id,
       CASE WHEN lo IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
            WHEN regexp_full_match(lo, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_full_match(lo, '.*(Z|[+-]\d{2}:\d{2})') THEN (CASE WHEN length(lo) >= 19 THEN lo ELSE substr(lo, 1, 10) || ' 00:00:00' || substr(lo, 11) END) ELSE (CASE WHEN length(lo) >= 19 THEN lo ELSE substr(lo, 1, 10) || ' 00:00:00' || substr(lo, 11) END) || '+00:00' END AS TIMESTAMPTZ) END
         AS last_order_date,
       CASE WHEN leo IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
            WHEN regexp_full_match(leo, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_full_match(leo, '.*(Z|[+-]\d{2}:\d{2})') THEN (CASE WHEN length(leo) >= 19 THEN leo ELSE substr(leo, 1, 10) || ' 00:00:00' || substr(leo, 11) END) ELSE (CASE WHEN length(leo) >= 19 THEN leo ELSE substr(leo, 1, 10) || ' 00:00:00' || substr(leo, 11) END) || '+00:00' END AS TIMESTAMPTZ) END
         AS last_email_open_date
FROM a
