-- Pair rows and distinct diners per restaurant with at least one pair.
SELECT restaurant_id, count(*) AS n_pairs, count(DISTINCT diner_id) AS n_diners
FROM (${delivery_matches}) GROUP BY restaurant_id
