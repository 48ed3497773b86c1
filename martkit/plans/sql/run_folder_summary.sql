-- One row per run folder: data files, bytes, latest change, completion marker, id validity.
SELECT run_root, run_id, count(*) FILTER (WHERE NOT is_marker) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS n_bytes, max(last_modified) AS last_modified,
       bool_or(is_marker) AS has_success, bool_or(valid_id) AS valid_id
FROM (${run_objects}) GROUP BY run_root, run_id
