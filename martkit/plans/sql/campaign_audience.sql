-- Per restaurant, the current profiles of deliverable active diners who may be contacted by email or push.
WITH profiles AS (
  SELECT external_id, lower(trim(email, E' \t\n\r')) AS email,
         coalesce(json_extract_string(rec, '$.email_subscribe') IN ('subscribed', 'opted_in')
                  AND json_type(rec, '$.email_subscribe') = 'VARCHAR', FALSE) AS by_email,
         external_id IN (SELECT external_id FROM (${push_reachable_users})) AS by_push
  FROM (${current_profiles})
), logins AS (
  SELECT login_user_id AS diner_id, lower(trim(email, E' \t\n\r')) AS email FROM login_user
)
SELECT DISTINCT d.restaurant_id, d.diner_id, p.external_id, p.by_email, p.by_push
FROM (${delivery_matches}) d JOIN logins l USING (diner_id) JOIN profiles p ON p.email = l.email
WHERE p.email <> '' AND (p.by_email OR p.by_push)
