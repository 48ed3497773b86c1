-- Edges of every well-formed, closed POLYGON text among the eligible zones, one row per edge.
-- A brute-force statement of the containment test: it uses no grid and no bounding boxes.
WITH zones AS (
  SELECT *, trim(wkt, E' \t\n\r') AS t FROM (${eligible_zones})
), parsed AS (
  SELECT restaurant_id, wkt, cbsa_name,
         regexp_extract_all(t, '\(([^()]*)\)', 1) AS ring_txt,
         regexp_replace(t, '\([^()]*\)', '()', 'g') AS skel
  FROM zones
), valid AS (
  SELECT restaurant_id, wkt, cbsa_name,
         list_transform(ring_txt, lambda r: list_transform(string_split(r, ','),
             lambda v: {'x': CAST(string_split(trim(regexp_replace(v, '\s+', ' ', 'g')), ' ')[1] AS DOUBLE),
                   'y': CAST(string_split(trim(regexp_replace(v, '\s+', ' ', 'g')), ' ')[2] AS DOUBLE)})) AS rings
  FROM parsed
  WHERE regexp_full_match(skel, '(?i)POLYGON\s*\(\s*\(\)(\s*,\s*\(\))*\s*\)')
    AND list_bool_and(list_transform(ring_txt, lambda r: list_bool_and(list_transform(string_split(r, ','),
        lambda v: regexp_full_match(v, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s+[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))))
), closed AS (
  SELECT * FROM valid
  WHERE list_bool_and(list_transform(rings, lambda r: r[1].x = r[len(r)].x AND r[1].y = r[len(r)].y))
), zone_rows AS (
  SELECT *, row_number() OVER () AS zone_row FROM (${eligible_zones})
), ring_rows AS (
  SELECT zr.zone_row, zr.restaurant_id, zr.cbsa_name, unnest(c.rings) AS ring
  FROM zone_rows zr JOIN closed c
    ON zr.restaurant_id = c.restaurant_id AND zr.wkt = c.wkt AND zr.cbsa_name = c.cbsa_name
)
SELECT zone_row, restaurant_id, cbsa_name,
       ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM ring_rows)
