-- One JSON document per current named node.
WITH current AS (
  SELECT * FROM osm_nodes
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST,
    changeset DESC NULLS LAST, uid DESC NULLS LAST, user_name DESC NULLS LAST, lat DESC, lon DESC, tags DESC NULLS LAST) = 1
),
named AS (
  SELECT *, list_filter(tags, lambda t: t.k = 'name')[-1].v AS name FROM current WHERE coalesce(list_filter(tags, lambda t: t.k = 'name')[-1].v, '') <> ''
),
cells AS (SELECT *, array_to_string(list_transform(range(8), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '') AS gh8 FROM named)
SELECT node_id AS id, substr(gh8, 1, 4) AS geo_20km, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts, lat, lon,
  json_object('id', node_id::VARCHAR, 'version', version::VARCHAR, 'timestamp', ts, 'uid', uid,
              'user', user_name, 'changeset', changeset::VARCHAR, 'lat', lat, 'lon', lon,
              'geo_20m', gh8, 'geo_2400m', substr(gh8, 1, 5), 'geo_20km', substr(gh8, 1, 4),
              'geo_80km', substr(gh8, 1, 3), 'kv', to_json(map_from_entries(list_transform(list_filter(list_filter(tags, lambda t: t.k IS NOT NULL), lambda t, i: NOT list_contains(list_transform(list_filter(tags, lambda u: u.k IS NOT NULL)[i + 1:], lambda u: u.k), t.k)), lambda t: {'key': t.k, 'value': t.v}))))::VARCHAR AS doc
FROM cells
