-- Delivery reach as of 2026-01-01 00:00:00, all metros: one (diner_id, restaurant_id) per match.
SELECT diner_id, restaurant_id FROM (${delivery_matches})
