-- One 8-field place line per current named node.
WITH current AS (
  SELECT * FROM osm_nodes
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST,
    changeset DESC NULLS LAST, uid DESC NULLS LAST, user_name DESC NULLS LAST, lat DESC, lon DESC, tags DESC NULLS LAST) = 1
),
named AS (
  SELECT *, list_filter(tags, lambda t: t.k = 'name')[-1].v AS name FROM current WHERE coalesce(list_filter(tags, lambda t: t.k = 'name')[-1].v, '') <> ''
)
SELECT node_id, concat_ws('<', node_id::VARCHAR, coalesce(replace(replace(replace(replace(replace(ts, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'), ''), coalesce(replace(replace(replace(replace(replace(uid, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'), ''),
  printf('%.7f', lat), printf('%.7f', lon), replace(replace(replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'), array_to_string(list_concat(list_transform(list_filter(coalesce(tags, []), lambda t: coalesce(t.k <> 'name', true)), lambda t: replace(replace(replace(replace(replace((translate(coalesce(t.k, ''), '|=', '~~') || '=' || translate(coalesce(t.v, ''), '|=', '~~')), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')), [substr(array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), ''), 1, 3), substr(array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), ''), 1, 4), substr(array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), ''), 1, 5), array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '')]), '|'), array_to_string(list_transform(range(12), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '')) AS line
FROM named
