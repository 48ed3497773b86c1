-- Order rows, orders and distinct emails per brand and month of the last order.
SELECT brand, CAST(date_trunc('month', last_order_date_ct) AS DATE) AS month, count(*) AS n_rows,
       CAST(sum(order_count) AS BIGINT) AS orders, count(DISTINCT diner_email) AS n_emails
FROM diner_order_agg WHERE last_order_date_ct IS NOT NULL GROUP BY 1, 2
