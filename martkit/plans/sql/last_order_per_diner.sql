-- Latest order time per exact email text; NULL emails form one group.
SELECT diner_email AS email, max(last_order_date_ct) AS last_order_date
FROM diner_order_agg GROUP BY diner_email
