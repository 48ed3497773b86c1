-- Distinct located active diners that no eligible zone of their metro contains.
SELECT DISTINCT diner_id, lat, lon, cbsa_name FROM (${active_diner_rows})
WHERE lat IS NOT NULL AND lon IS NOT NULL
EXCEPT
SELECT diner_id, lat, lon, cbsa_name FROM (${delivery_matches})
