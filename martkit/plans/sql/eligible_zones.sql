-- Delivery-zone polygons of live, non-test restaurants in package states 2-5, with their metro.
SELECT DISTINCT r.cust_id AS restaurant_id, g.g AS wkt, z.cbsa_name
FROM restaurant r
JOIN geom g ON r.cust_id = g.cust_id
JOIN postal_code_dim z ON r.zip = z.postal_code
WHERE r.test_restaurant = false
  AND r.package_state_type_id IN (2, 3, 4, 5)
  AND starts_with(g.g, 'POLYGON')
  AND z.cbsa_name IS NOT NULL
