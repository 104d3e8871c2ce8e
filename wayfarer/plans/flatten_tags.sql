-- The tag field of the place line format for every tagged node row.
SELECT node_id, version, array_to_string(list_concat(list_transform(list_filter(coalesce(tags, []), lambda t: coalesce(t.k <> 'name', true)), lambda t: translate(coalesce(t.k, ''), '|=', '~~') || '=' || translate(coalesce(t.v, ''), '|=', '~~')), [substr(array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), ''), 1, 3), substr(array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), ''), 1, 4), substr(array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), ''), 1, 5), array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '')]), '|') AS tag_text FROM osm_nodes
WHERE tags IS NOT NULL AND len(tags) > 0
