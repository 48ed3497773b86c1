-- Diner addresses with coordinates read as doubles when they are plain decimal numbers.
SELECT diner_id, zip,
       CASE WHEN regexp_full_match(trim(lat, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(lat, E' \t\n\r') AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(trim(lon, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(lon, E' \t\n\r') AS DOUBLE) END AS lon
FROM diner_last_address
