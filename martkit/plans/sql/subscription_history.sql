-- Periods of an unchanged (email_subscribe, push_subscribe) per profile, over one record an export date.
WITH records AS (
  SELECT external_id, line_id, pos, TRY_CAST(regexp_extract(source_path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt,
         CASE json_type(rec, '$.email_subscribe') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.email_subscribe')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.email_subscribe') AS VARCHAR) END AS email_subscribe,
         CASE json_type(rec, '$.push_subscribe') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.push_subscribe')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.push_subscribe') AS VARCHAR) END AS push_subscribe
  FROM (${profile_record_ids}) WHERE external_id IS NOT NULL
), daily AS (
  SELECT * FROM records WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY external_id, dt ORDER BY line_id DESC, pos DESC) = 1
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND email_subscribe IS NOT DISTINCT FROM lag(email_subscribe) OVER w
                      AND push_subscribe IS NOT DISTINCT FROM lag(push_subscribe) OVER w THEN 0 ELSE 1 END AS starts
  FROM daily WINDOW w AS (PARTITION BY external_id ORDER BY dt)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY external_id ORDER BY dt) AS period FROM marked
), periods AS (
  SELECT external_id, min(dt) AS valid_from, any_value(struct_pack(e := email_subscribe, p := push_subscribe)) AS state, count(*) AS n_exports
  FROM numbered GROUP BY external_id, period
)
SELECT external_id, valid_from, lead(valid_from) OVER (PARTITION BY external_id ORDER BY valid_from) AS valid_to,
       state.e AS email_subscribe, state.p AS push_subscribe, n_exports
FROM periods
