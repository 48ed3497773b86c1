-- Delivery pairs of diners and zones in the metro 'Port Calder-Brinmoor' only.
SELECT diner_id, restaurant_id FROM (${delivery_matches}) WHERE cbsa_name = 'Port Calder-Brinmoor'
