-- Diners with more than one distinct (zip, lat, lon) address row.
SELECT diner_id, count(*) AS n_rows, count(DISTINCT (zip, lat, lon)) AS n_addresses
FROM diner_last_address GROUP BY diner_id HAVING count(DISTINCT (zip, lat, lon)) > 1
