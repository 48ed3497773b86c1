-- Address rows per coordinate status.
WITH s AS (
  SELECT CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'missing'
    WHEN NOT regexp_full_match(trim(lat, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      OR NOT regexp_full_match(trim(lon, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_numeric'
    WHEN CAST(trim(lat, E' \t\n\r') AS DOUBLE) = 0 AND CAST(trim(lon, E' \t\n\r') AS DOUBLE) = 0 THEN 'zero'
    WHEN abs(CAST(trim(lat, E' \t\n\r') AS DOUBLE)) > 90 OR abs(CAST(trim(lon, E' \t\n\r') AS DOUBLE)) > 180 THEN 'out_of_range'
    ELSE 'ok' END AS status
  FROM diner_last_address)
SELECT status, count(*) AS n_rows FROM s GROUP BY status
