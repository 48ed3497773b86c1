-- Distinct brand values of the order aggregates, NULL included.
SELECT DISTINCT brand FROM diner_order_agg
