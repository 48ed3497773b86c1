-- Objects inside run folders with their run root, run id and id validity.
SELECT object_key, size_bytes, last_modified,
       split_part(object_key, '/run_id=', 1) AS run_root,
       regexp_extract(object_key, '/run_id=([^/]*)', 1) AS run_id,
       regexp_full_match(regexp_extract(object_key, '/run_id=([^/]*)', 1), '[0-9]{8}_[0-9]{4}') AS valid_id,
       regexp_extract(object_key, '[^/]*$') = '_SUCCESS' AS is_marker
FROM storage_objects WHERE contains(object_key, '/run_id=')
