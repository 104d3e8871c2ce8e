-- The ten 6-character cells with most pubs inside the busiest pub cell, with centres.
WITH split AS (
  SELECT line_id, source_file, rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, string_split(rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '<') AS f
  FROM place_lines
),
good AS (
  SELECT line_id, f, list_transform(list_filter(string_split(f[7], '|'), lambda t: t <> ''), lambda t: regexp_replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '[''",{}]', '', 'g')) AS tags
  FROM split
  WHERE NOT regexp_full_match(text, 'N rows: [0-9]+') AND len(f) = 10
    AND regexp_full_match(f[4], '-?[0-9]+\.[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+\.[0-9]+')
    AND try_cast(f[1] AS BIGINT) IS NOT NULL
    AND try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
),
cleaned AS (
  SELECT substr(f[8], 1, 4) AS geohash4,
    coalesce(split_part(list_filter(tags, lambda t: starts_with(t, 'amenity'))[-1], '=', 2), '') AS amenity,
    f[1]::BIGINT AS id,
    strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') AS date_time,
    f[3] AS uid,
    replace(replace(replace(replace(replace(f[6], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS name,
    f[4]::DOUBLE AS lat,
    f[5]::DOUBLE AS lon,
    list_concat(list_filter(regexp_split_to_array(lower(f[6]), '[^\p{L}\p{N}_]+'), lambda w: w <> ''), tags) AS key_value,
    array_to_string(list_transform(list_filter(tags, lambda t: NOT starts_with(t, 'amenity') AND regexp_full_match(t, 'addr:(?:city|postcode|street)=.+')), lambda t: regexp_extract(t, '^addr:(?:city|postcode|street)=(.+)$', 1)), ' ') AS search_hints,
    try_cast(nullif(f[9], '') AS DOUBLE) AS rating,
    try_cast(nullif(f[10], '') AS TIMESTAMP) AS rating_ts,
    line_id
  FROM good
),
places AS (
  SELECT * EXCLUDE (line_id) FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY geohash4, amenity, id ORDER BY date_time DESC, line_id DESC) = 1
),
region AS (
  SELECT geohash4 AS tok FROM places WHERE list_contains(key_value, 'amenity=pub')
  GROUP BY geohash4 ORDER BY count(*) DESC, geohash4 LIMIT 1
),
counts AS (
  SELECT key_value[-1] AS cell, count(*) AS n_pubs FROM places
  WHERE list_contains(key_value, 'amenity=pub') AND list_contains(key_value, (SELECT tok FROM region))
  GROUP BY 1
),
top AS (SELECT * FROM counts ORDER BY n_pubs DESC, cell LIMIT 10)
SELECT (row_number() OVER (ORDER BY n_pubs DESC, cell))::INTEGER AS rank, cell, n_pubs,
  (((list_sum(list_transform(range((5 * length(cell))), lambda b: CASE WHEN b % 2 = 1 THEN (((strpos('0123456789bcdefghjkmnpqrstuvwxyz', substr(cell, b // 5 + 1, 1)) - 1) >> (4 - b % 5)) & 1)::BIGINT << (((5 * length(cell)) // 2) - 1 - b // 2) ELSE 0 END)) * (180.0 / pow(2.0, ((5 * length(cell)) // 2))) - 90.0)) + ((list_sum(list_transform(range((5 * length(cell))), lambda b: CASE WHEN b % 2 = 1 THEN (((strpos('0123456789bcdefghjkmnpqrstuvwxyz', substr(cell, b // 5 + 1, 1)) - 1) >> (4 - b % 5)) & 1)::BIGINT << (((5 * length(cell)) // 2) - 1 - b // 2) ELSE 0 END)) * (180.0 / pow(2.0, ((5 * length(cell)) // 2))) - 90.0) + (180.0 / pow(2.0, ((5 * length(cell)) // 2))))) / 2 AS centre_lat, (((list_sum(list_transform(range((5 * length(cell))), lambda b: CASE WHEN b % 2 = 0 THEN (((strpos('0123456789bcdefghjkmnpqrstuvwxyz', substr(cell, b // 5 + 1, 1)) - 1) >> (4 - b % 5)) & 1)::BIGINT << ((((5 * length(cell)) + 1) // 2) - 1 - b // 2) ELSE 0 END)) * (360.0 / pow(2.0, (((5 * length(cell)) + 1) // 2))) - 180.0)) + ((list_sum(list_transform(range((5 * length(cell))), lambda b: CASE WHEN b % 2 = 0 THEN (((strpos('0123456789bcdefghjkmnpqrstuvwxyz', substr(cell, b // 5 + 1, 1)) - 1) >> (4 - b % 5)) & 1)::BIGINT << ((((5 * length(cell)) + 1) // 2) - 1 - b // 2) ELSE 0 END)) * (360.0 / pow(2.0, (((5 * length(cell)) + 1) // 2))) - 180.0) + (360.0 / pow(2.0, (((5 * length(cell)) + 1) // 2))))) / 2 AS centre_lon
FROM top
