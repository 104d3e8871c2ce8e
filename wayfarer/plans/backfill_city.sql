-- Place lines given the dominant gazetteer city of their cell when they have no city tag.
WITH split AS (
  SELECT line_id, source_file, rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, string_split(rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '<') AS f
  FROM place_lines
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
counts AS (SELECT geohash5, city, count(*) AS n FROM gazetteer GROUP BY ALL),
cities AS (SELECT geohash5, arg_min(city, (-n, city)) AS city FROM counts GROUP BY geohash5),
lines AS (
  SELECT line_id, f, f[7] AS tags,
    CASE WHEN NOT contains(f[7], 'addr:city=') THEN string_split(f[7], '|')[-2] END AS cell
  FROM split WHERE len(f) IN (8, 10)
)
SELECT line_id, array_to_string(list_concat(f[1:6],
  [CASE WHEN contains(tags, 'addr:city=') THEN tags ELSE 'addr:city=' || coalesce(c.city, '') || '|' || tags END],
  f[8:]), '<') AS line
FROM lines LEFT JOIN cities c ON c.geohash5 = lines.cell
