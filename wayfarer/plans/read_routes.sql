-- Route geometries (WKT or GeoJSON LineString) cut into numbered segments.
WITH wkt AS (
  SELECT route_id, string_split(regexp_extract(geometry, '(?is)^\s*linestring\s*\((.*)\)\s*$', 1), ',') AS parts
  FROM routes WHERE regexp_matches(geometry, '(?is)^\s*linestring\s*\((.*)\)\s*$')
),
wkt_v AS (
  SELECT route_id, list_transform(parts, lambda p: {'lon': regexp_extract(p, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\s+[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?\s*$', 1)::DOUBLE,
                                                  'lat': regexp_extract(p, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\s+[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?\s*$', 2)::DOUBLE}) AS v
  FROM wkt WHERE list_bool_and(list_transform(parts, lambda p: regexp_matches(p, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\s+[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?\s*$')))
),
gj AS (
  SELECT route_id, try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][]) AS c
  FROM routes
  WHERE NOT regexp_matches(geometry, '(?is)^\s*linestring\s*\((.*)\)\s*$') AND json_valid(geometry)
    AND lower(json_extract_string(geometry, '$.type')) = 'linestring'
),
gj_v AS (
  SELECT route_id, list_transform(c, lambda x: {'lon': x[1], 'lat': x[2]}) AS v
  FROM gj WHERE c IS NOT NULL AND list_bool_and(list_transform(c, lambda x: len(x) >= 2 AND x[1] IS NOT NULL AND x[2] IS NOT NULL))
),
verts AS (SELECT * FROM wkt_v UNION ALL SELECT * FROM gj_v),
segs AS (SELECT route_id, v, unnest(range(1, len(v))) AS seq FROM verts WHERE len(v) >= 2)
SELECT route_id, seq::INTEGER AS seq, v[seq].lon AS lon1, v[seq].lat AS lat1, v[seq + 1].lon AS lon2, v[seq + 1].lat AS lat2
FROM segs
