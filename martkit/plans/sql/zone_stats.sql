-- Rings, vertices, outer bounding box and planar area of each well-formed eligible zone.
WITH z AS (
  SELECT DISTINCT e.restaurant_id, e.wkt, w.rings
  FROM (${eligible_zones}) e JOIN (${wkt_parts}) w ON w.cust_id = e.restaurant_id AND w.g = e.wkt
  WHERE w.status = 'polygon'
), a AS (
  SELECT *, list_transform(rings, lambda r: abs(list_sum(list_transform(range(1, len(r)),
             lambda i: r[i].x * r[i + 1].y - r[i + 1].x * r[i].y))) / 2.0) AS areas
  FROM z
)
SELECT restaurant_id, wkt, CAST(len(rings) AS INTEGER) AS n_rings,
       CAST(list_sum(list_transform(rings, lambda r: len(r))) AS INTEGER) AS n_vertices,
       list_min(list_transform(rings[1], lambda v: v.x)) AS min_x, list_min(list_transform(rings[1], lambda v: v.y)) AS min_y,
       list_max(list_transform(rings[1], lambda v: v.x)) AS max_x, list_max(list_transform(rings[1], lambda v: v.y)) AS max_y,
       areas[1] - coalesce(list_sum(areas[2:]), 0) AS area
FROM a
