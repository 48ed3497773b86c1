-- Login accounts and profiles grouped by shared emails and aliases, over any number of steps.
WITH RECURSIVE records AS (
  SELECT external_id, rec, CASE json_type(rec, '$.email') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.email')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, '$.email') AS VARCHAR) END AS email
  FROM (${profile_record_ids}) WHERE external_id IS NOT NULL AND external_id <> 'qa-load-test-0001'
), members AS (
  SELECT 'login' AS source, CAST(login_user_id AS VARCHAR) AS id FROM login_user
  UNION SELECT 'profile', external_id FROM records
), aliases AS (
  SELECT external_id, unnest(json_extract(rec, '$.user_aliases[*]')) AS a FROM records WHERE json_type(rec, '$.user_aliases') = 'ARRAY'
), links AS (
  SELECT 'login:' || login_user_id AS node, 'e' || lower(trim(email, E' \t\n\r')) AS value FROM login_user
  UNION SELECT 'profile:' || external_id, 'e' || lower(trim(email, E' \t\n\r')) FROM records
  UNION SELECT 'profile:' || external_id, 'a' || CAST(json_array(a->>'$.alias_label', a->>'$.alias_name') AS VARCHAR) FROM aliases
  WHERE a->>'$.alias_label' IS NOT NULL AND a->>'$.alias_name' IS NOT NULL
), real AS (
  SELECT * FROM links WHERE value IS NOT NULL AND value NOT IN ('e', 'eguest@checkout.invalid')
), reached AS (
  SELECT source || ':' || id AS node, source || ':' || id AS other FROM members
  UNION SELECT r.node, b.node FROM reached r JOIN real a ON a.node = r.other JOIN real b ON b.value = a.value
)
SELECT source, id, min(other) AS person_id, count(*) AS n_members
FROM members JOIN reached ON node = source || ':' || id GROUP BY source, id
