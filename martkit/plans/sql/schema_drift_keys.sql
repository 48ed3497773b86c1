-- Keys outside the declared layout, at top level and inside an object custom_attributes, with the
-- number of records holding each.
WITH r AS (SELECT rec FROM (${profile_records}) WHERE rec IS NOT NULL),
top AS (
  SELECT DISTINCT rid, k AS key_path FROM (SELECT row_number() OVER () AS rid, unnest(json_keys(rec)) AS k FROM r)
  WHERE k NOT IN ('apps', 'system_id', 'campaigns_received', 'canvases_received', 'country', 'created_at',
                  'custom_attributes', 'custom_events', 'devices', 'email', 'email_subscribe',
                  'email_unsubscribed_at', 'external_id', 'first_name', 'gender', 'language', 'last_name',
                  'purchases', 'push_opted_in_at', 'push_subscribe', 'push_tokens', 'push_unsubscribed_at',
                  'random_bucket', 'time_zone', 'total_revenue', 'uninstalled_at', 'user_aliases')
), attr AS (
  SELECT DISTINCT rid, 'custom_attributes.' || k AS key_path
  FROM (SELECT row_number() OVER () AS rid, unnest(json_keys(rec, '$.custom_attributes')) AS k FROM r
        WHERE json_type(rec, '$.custom_attributes') = 'OBJECT')
  WHERE k NOT IN ('active_flag', 'date_created', 'email_deliverability_status', 'email_permission_status',
                  'is_corporate', 'last_email_click_date', 'last_email_delivered_date', 'last_email_open_date',
                  'last_order_date', 'responsys_last_open_date', 'source_first', 'source_recent', 'zip_code')
)
SELECT key_path, count(*) AS n_records FROM (SELECT * FROM top UNION ALL SELECT * FROM attr) GROUP BY key_path
