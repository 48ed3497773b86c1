-- Every (active-diner row, eligible-zone row) of one metro where the zone contains the diner, by
-- brute force: each diner is tested against every edge of every zone of its metro, even-odd rule.
WITH diners AS (
  SELECT *, row_number() OVER () AS diner_row FROM (${active_diner_rows})
), edges AS (${zone_edges})
SELECT d.diner_row, d.diner_id, d.lat, d.lon, d.cbsa_name, d.last_order_date, e.zone_row, e.restaurant_id
FROM diners d
JOIN edges e ON d.cbsa_name = e.cbsa_name
WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL
GROUP BY d.diner_row, d.diner_id, d.lat, d.lon, d.cbsa_name, d.last_order_date, e.zone_row, e.restaurant_id
HAVING sum(CASE WHEN (e.y1 > d.lat) <> (e.y2 > d.lat)
                 AND d.lon < e.x1 + (d.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                THEN 1 ELSE 0 END) % 2 = 1
