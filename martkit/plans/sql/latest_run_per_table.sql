-- Per run root with a valid run: newest valid id, number of valid ids, completion of the newest.
WITH runs AS (${run_folder_summary})
SELECT run_root, max(run_id) AS latest_run_id, count(*) AS n_valid_runs,
       arg_max(has_success, run_id) AS latest_has_success
FROM runs WHERE valid_id GROUP BY run_root
