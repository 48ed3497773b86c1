-- The order aggregates unchanged (what a brand-partitioned run reads back).
SELECT diner_email, last_order_date_ct, order_count, brand FROM diner_order_agg
