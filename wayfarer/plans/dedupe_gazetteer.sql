-- One row per (geohash7, name, city) with the lowest osm_id and how many rows it replaces.
WITH typed AS (
  SELECT DISTINCT * FROM gazetteer_rows
),
keyed AS (
  SELECT array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(lon AS DOUBLE) END + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(lat AS DOUBLE) END + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '') AS geohash7,
    name, city, CASE WHEN regexp_full_match(osm_id, '[+-]?[0-9]+') THEN try_cast(osm_id AS BIGINT) END AS osm_id
  FROM typed
  WHERE regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND try_cast(lat AS DOUBLE) IS NOT NULL AND try_cast(lon AS DOUBLE) IS NOT NULL
    AND coalesce(name, '') <> '' AND coalesce(city, '') <> ''
)
SELECT geohash7, name, city, min(osm_id) AS osm_id, count(*) - 1 AS n_dropped FROM keyed GROUP BY ALL
