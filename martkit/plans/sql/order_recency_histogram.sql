-- Emails bucketed by whole days from their latest order to 2026-01-01 00:00:00.
WITH last AS (SELECT diner_email, max(last_order_date_ct) AS last FROM diner_order_agg
              WHERE diner_email IS NOT NULL GROUP BY diner_email),
     d AS (SELECT last, floor(epoch(TIMESTAMP '2026-01-01 00:00:00' - last) / 86400) AS days FROM last)
SELECT CASE WHEN last IS NULL THEN 'never'
            WHEN last > TIMESTAMP '2026-01-01 00:00:00' THEN 'future'
            WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 380 THEN '91-380'
            ELSE '381+' END AS bucket,
       count(*) AS n_emails
FROM d GROUP BY 1
