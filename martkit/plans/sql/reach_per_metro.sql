-- Coverage per metro of the postal dimension: active diners, eligible restaurants, pairs, reached.
WITH metros AS (SELECT DISTINCT cbsa_name FROM postal_code_dim WHERE cbsa_name IS NOT NULL),
     a AS (SELECT cbsa_name, count(DISTINCT diner_id) AS n FROM (${active_diner_rows}) GROUP BY cbsa_name),
     z AS (SELECT cbsa_name, count(DISTINCT restaurant_id) AS n FROM (${eligible_zones}) GROUP BY cbsa_name),
     p AS (SELECT cbsa_name, count(*) AS n, count(DISTINCT diner_id) AS r FROM (${delivery_matches}) GROUP BY cbsa_name)
SELECT metros.cbsa_name, coalesce(a.n, 0) AS n_active_diners, coalesce(z.n, 0) AS n_restaurants,
       coalesce(p.n, 0) AS n_pairs, coalesce(p.r, 0) AS n_reached
FROM metros LEFT JOIN a USING (cbsa_name) LEFT JOIN z USING (cbsa_name) LEFT JOIN p USING (cbsa_name)
