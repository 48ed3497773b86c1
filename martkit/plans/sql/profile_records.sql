-- One JSON record per object line, per object element of an array line, and one empty record per
-- corrupt line (as a permissive reader gives); blank lines give none.
SELECT line_id, source_path, CAST(line AS JSON) AS rec, 0 AS pos FROM (${profile_line_shapes}) WHERE shape = 'object'
UNION ALL
SELECT line_id, source_path, CAST(NULL AS JSON) AS rec, 0 AS pos FROM (${profile_line_shapes}) WHERE shape = 'corrupt'
UNION ALL
SELECT line_id, source_path, unnest(json_extract(line, '$[*]')) AS rec, unnest(range(CAST(json_array_length(line::JSON) AS BIGINT))) AS pos
FROM (${profile_line_shapes}) WHERE shape = 'object_array'
