-- Active-diner rows as of 2026-01-01 00:00:00 with the longest compared lookback (380 days),
-- carrying each email's latest order time so shorter windows are a filter on it.
WITH recent AS (
  SELECT diner_email AS email, max(last_order_date_ct) AS last_order_date
  FROM diner_order_agg
  GROUP BY diner_email
  HAVING max(last_order_date_ct) >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 380 DAY
)
SELECT a.diner_id,
       CASE WHEN regexp_full_match(trim(a.lat, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(a.lat, E' \t\n\r') AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(trim(a.lon, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(a.lon, E' \t\n\r') AS DOUBLE) END AS lon,
       z.cbsa_name,
       r.last_order_date
FROM diner_last_address a
JOIN login_user l ON l.login_user_id = a.diner_id
JOIN recent r ON r.email = l.email
JOIN postal_code_dim z ON z.postal_code = a.zip
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND z.cbsa_name IS NOT NULL
