-- Zips of restaurants and diner addresses that are NULL or unknown to the postal dimension.
SELECT 'restaurant' AS source, zip, count(*) AS n_rows FROM restaurant
WHERE zip IS NULL OR zip NOT IN (SELECT postal_code FROM postal_code_dim) GROUP BY zip
UNION ALL
SELECT 'diner_last_address' AS source, zip, count(*) AS n_rows FROM diner_last_address
WHERE zip IS NULL OR zip NOT IN (SELECT postal_code FROM postal_code_dim) GROUP BY zip
