-- Restaurants passing the delivery filters in a known metro, with no usable POLYGON zone.
SELECT r.cust_id, z.cbsa_name
FROM restaurant r JOIN postal_code_dim z ON r.zip = z.postal_code
WHERE r.test_restaurant = false AND r.package_state_type_id IN (2, 3, 4, 5) AND z.cbsa_name IS NOT NULL
  AND r.cust_id NOT IN (SELECT cust_id FROM (${wkt_parts}) WHERE status = 'polygon' AND starts_with(g, 'POLYGON'))
