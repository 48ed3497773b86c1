-- Each export line with its shape: blank, object, object_array or corrupt, and its record count.
WITH l AS (
  SELECT line_id, source_path, line,
         regexp_full_match(line, '\s*') AS blank,
         json_valid(line) AS valid
  FROM profile_lines
), s AS (
  SELECT *, CASE
      WHEN blank THEN 'blank'
      WHEN NOT valid THEN 'corrupt'
      WHEN json_type(line::JSON) = 'OBJECT' THEN 'object'
      WHEN json_type(line::JSON) = 'ARRAY'
       AND coalesce(list_bool_and(list_transform(json_extract(line, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
        THEN 'object_array'
      ELSE 'corrupt' END AS shape
  FROM l
)
SELECT line_id, source_path, line, shape,
       CASE shape WHEN 'object' THEN 1 WHEN 'object_array' THEN json_array_length(line::JSON) ELSE 0 END AS n_records
FROM s
