-- Visit sites keyed by 9-character cell; the smallest name wins a shared cell.
WITH s AS (
  SELECT array_to_string(list_transform(range(9), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '') AS geohash, site_name, lat, lon, coalesce(enabled, true) AS enabled FROM visit_sites
)
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY site_name, lat, lon) = 1
