-- Each eligible zone with the number of active-diner rows of its metro.
WITH c AS (SELECT cbsa_name, count(*) AS n FROM (${active_diner_rows}) GROUP BY cbsa_name)
SELECT z.restaurant_id, z.wkt, z.cbsa_name, c.n AS n_candidates
FROM (${eligible_zones}) z JOIN c USING (cbsa_name)
