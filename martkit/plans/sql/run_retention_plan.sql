-- Objects of valid runs ranked beyond the 7 newest of their root.
WITH o AS (${run_objects}),
     r AS (SELECT run_root, run_id, row_number() OVER (PARTITION BY run_root ORDER BY run_id DESC) AS rnk
           FROM (SELECT DISTINCT run_root, run_id FROM o WHERE valid_id))
SELECT o.object_key, o.run_root, o.run_id FROM o JOIN r USING (run_root, run_id) WHERE r.rnk > 7
