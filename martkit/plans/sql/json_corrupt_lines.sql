-- Lines that are neither blank nor a JSON object or array of objects.
SELECT line_id, source_path, line FROM (${profile_line_shapes}) WHERE shape = 'corrupt'
