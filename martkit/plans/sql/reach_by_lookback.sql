-- Delivery reach under activity windows of 30, 90 and 380 days before 2026-01-01 00:00:00.
WITH m AS (${delivery_matches}),
     lb AS (SELECT unnest([30, 90, 380]) AS lookback_days)
SELECT CAST(lb.lookback_days AS INTEGER) AS lookback_days, count(m.diner_id) AS n_pairs,
       count(DISTINCT m.diner_id) AS n_diners, count(DISTINCT m.restaurant_id) AS n_restaurants
FROM lb LEFT JOIN m ON m.last_order_date >= TIMESTAMP '2026-01-01 00:00:00' - lb.lookback_days * INTERVAL 1 DAY
GROUP BY lb.lookback_days
