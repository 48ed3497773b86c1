-- Each distinct (cust_id, g) of the zone table with its WKT status and parsed rings. Blanks around
-- the text and the keyword's case are ignored; 'empty', 'malformed', 'unclosed' or the geometry type.
WITH z AS (
  SELECT DISTINCT cust_id, g FROM geom
), t AS (
  SELECT cust_id, g, trim(g, E' \t\n\r') AS t FROM z
), p AS (
  SELECT *, regexp_extract_all(t, '\(([^()]*)\)', 1) AS ring_txt,
         regexp_replace(t, '\([^()]*\)', '()', 'g') AS skel
  FROM t
), v AS (
  SELECT *,
    coalesce(list_bool_and(list_transform(ring_txt, lambda r: list_bool_and(list_transform(string_split(r, ','),
        lambda x: regexp_full_match(x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s+[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))))), true) AS vertices_ok,
    list_transform(ring_txt, lambda r: list_transform(string_split(r, ','),
        lambda x: {'x': TRY_CAST(string_split(trim(regexp_replace(x, '\s+', ' ', 'g')), ' ')[1] AS DOUBLE),
                   'y': TRY_CAST(string_split(trim(regexp_replace(x, '\s+', ' ', 'g')), ' ')[2] AS DOUBLE)})) AS rings
  FROM p
), c AS (
  SELECT *, coalesce(list_bool_and(list_transform(rings, lambda r: r[1].x = r[len(r)].x AND r[1].y = r[len(r)].y)), true) AS closed
  FROM v
)
SELECT cust_id, g, rings,
  CASE
    WHEN regexp_full_match(t, '(?i)(POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON|GEOMETRYCOLLECTION)\s+EMPTY') THEN 'empty'
    WHEN regexp_full_match(skel, '(?i)POLYGON\s*\(\s*\(\)(\s*,\s*\(\))*\s*\)') AND vertices_ok THEN CASE WHEN closed THEN 'polygon' ELSE 'unclosed' END
    WHEN regexp_full_match(skel, '(?i)MULTIPOLYGON\s*\(\s*\(\s*\(\)(\s*,\s*\(\))*\s*\)(\s*,\s*\(\s*\(\)(\s*,\s*\(\))*\s*\))*\s*\)') AND vertices_ok
      THEN CASE WHEN closed THEN 'multipolygon' ELSE 'unclosed' END
    WHEN regexp_full_match(t, '(?i)POINT\s*\(\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s+[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\)') THEN 'point'
    ELSE 'malformed' END AS status
FROM c
