-- Per order brand: emails with an order on or after 2026-01-01 00:00:00 minus 380 days, and orders.
SELECT brand, count(DISTINCT diner_email) AS n_active_emails, CAST(sum(order_count) AS BIGINT) AS n_orders
FROM diner_order_agg WHERE last_order_date_ct >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 380 DAY
GROUP BY brand
