-- Every loaded place described in words with the three-tier fallback.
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
g_valid AS (
  SELECT nullif(name, '') AS name, nullif(alternative_names, '') AS alternative_names, nullif(osm_type, '') AS osm_type, nullif(osm_id, '') AS osm_id, nullif(osm_class, '') AS osm_class, nullif(the_type, '') AS the_type, nullif(lon, '') AS lon, nullif(lat, '') AS lat, nullif(place_rank, '') AS place_rank, nullif(importance, '') AS importance, nullif(street, '') AS street, nullif(city, '') AS city, nullif(county, '') AS county, nullif(state, '') AS state, nullif(country, '') AS country, nullif(country_code, '') AS country_code, nullif(display_name, '') AS display_name, nullif(west, '') AS west, nullif(south, '') AS south, nullif(east, '') AS east, nullif(north, '') AS north, nullif(wikidata, '') AS wikidata, nullif(wikipedia, '') AS wikipedia
  FROM gazetteer_rows
  WHERE coalesce(regexp_full_match(lon, '-?[0-9]+\.[0-9]+'), false) AND coalesce(regexp_full_match(lat, '-?[0-9]+\.[0-9]+'), false) AND coalesce(regexp_full_match(west, '-?[0-9]+\.[0-9]+'), false) AND coalesce(regexp_full_match(south, '-?[0-9]+\.[0-9]+'), false) AND coalesce(regexp_full_match(east, '-?[0-9]+\.[0-9]+'), false) AND coalesce(regexp_full_match(north, '-?[0-9]+\.[0-9]+'), false)
),
g_named AS (
  SELECT * REPLACE (CASE WHEN alternative_names IS NULL THEN name || ' '
                         ELSE regexp_replace(alternative_names, ',\s*', ' ', 'g') END AS alternative_names)
  FROM g_valid WHERE name IS NOT NULL AND city IS NOT NULL
),
g_typed AS (
  SELECT name, alternative_names, osm_type, try_cast(osm_id AS BIGINT) AS osm_id, osm_class, the_type, try_cast(lon AS DOUBLE) AS lon, try_cast(lat AS DOUBLE) AS lat, try_cast(place_rank AS BIGINT) AS place_rank, try_cast(importance AS DOUBLE) AS importance, street, city, county, state, country, country_code, display_name, try_cast(west AS DOUBLE) AS west, try_cast(south AS DOUBLE) AS south, try_cast(east AS DOUBLE) AS east, try_cast(north AS DOUBLE) AS north, wikidata, wikipedia FROM g_named
),
g_cells AS (
  SELECT *, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '') AS geohash7 FROM g_typed
),
gazetteer AS (
  SELECT * EXCLUDE (geohash7), substr(geohash7, 1, 5) AS geohash5, substr(geohash7, 1, 6) AS geohash6, geohash7
  FROM g_cells
  QUALIFY row_number() OVER (PARTITION BY geohash7, name, city ORDER BY osm_id, name NULLS FIRST, alternative_names NULLS FIRST, osm_type NULLS FIRST, osm_class NULLS FIRST, the_type NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, place_rank NULLS FIRST, importance NULLS FIRST, street NULLS FIRST, city NULLS FIRST, county NULLS FIRST, state NULLS FIRST, country NULLS FIRST, country_code NULLS FIRST, display_name NULLS FIRST, west NULLS FIRST, south NULLS FIRST, east NULLS FIRST, north NULLS FIRST, wikidata NULLS FIRST, wikipedia NULLS FIRST) = 1
),
t0_occ AS (SELECT geohash7 AS cell, unnest(list_concat(string_split(lower(name), ' '), string_split(lower(city), ' '))) AS word FROM gazetteer),
t0_cnt AS (SELECT cell, word, count(*) AS n FROM t0_occ GROUP BY ALL),
t0 AS (
  SELECT cell, string_agg(word, ' ' ORDER BY n DESC, word) AS terms FROM (
    SELECT * FROM t0_cnt QUALIFY row_number() OVER (PARTITION BY cell ORDER BY n DESC, word) <= 4)
  GROUP BY cell
),
t1_occ AS (SELECT geohash6 AS cell, unnest(list_concat(string_split(lower(name), ' '), string_split(lower(city), ' '))) AS word FROM gazetteer),
t1_cnt AS (SELECT cell, word, count(*) AS n FROM t1_occ GROUP BY ALL),
t1 AS (
  SELECT cell, string_agg(word, ' ' ORDER BY n DESC, word) AS terms FROM (
    SELECT * FROM t1_cnt QUALIFY row_number() OVER (PARTITION BY cell ORDER BY n DESC, word) <= 4)
  GROUP BY cell
),
t2_occ AS (SELECT geohash5 AS cell, unnest(string_split(lower(city), ' ')) AS word FROM gazetteer),
t2_cnt AS (SELECT cell, word, count(*) AS n FROM t2_occ GROUP BY ALL),
t2 AS (
  SELECT cell, string_agg(word, ' ' ORDER BY n DESC, word) AS terms FROM (
    SELECT * FROM t2_cnt QUALIFY row_number() OVER (PARTITION BY cell ORDER BY n DESC, word) <= 1)
  GROUP BY cell
),
pos AS (
  SELECT geohash4, amenity, id, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((lon + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((lat + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '') AS c7 FROM places
)
SELECT pos.geohash4, pos.amenity, pos.id, coalesce(t0.terms, t1.terms, t2.terms) AS terms, coalesce(CASE WHEN t0.terms IS NOT NULL THEN 7 END, CASE WHEN t1.terms IS NOT NULL THEN 6 END, CASE WHEN t2.terms IS NOT NULL THEN 5 END)::INTEGER AS tier
FROM pos
LEFT JOIN t0 ON t0.cell = substr(pos.c7, 1, 7)
LEFT JOIN t1 ON t1.cell = substr(pos.c7, 1, 6)
LEFT JOIN t2 ON t2.cell = substr(pos.c7, 1, 5)
