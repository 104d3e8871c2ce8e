-- Places the exact search finds that the quick cell search misses, with why.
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
probes AS (
  SELECT position_id, any_value(lat) AS p_lat, any_value(lon) AS p_lon, any_value(amenity) AS p_amenity, array_to_string(list_transform(range(4), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda j: (CASE WHEN (5 * k + j) % 2 = 0 THEN (least(greatest(floor((any_value(lon) + 180) / 360 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 ELSE (least(greatest(floor((any_value(lat) + 90) / 180 * 1073741824), 0), 1073741823)::BIGINT >> (29 - (5 * k + j) // 2)) & 1 END) << (4 - j)))::INTEGER, 1)), '') AS p_cell
  FROM visitor_positions GROUP BY position_id
),
pairs_w AS (
  SELECT p.*, q.* FROM probes p JOIN places q ON abs(p.p_lat - q.lat) <= 0.04567077251433429
  WHERE p.p_amenity IS NOT NULL AND list_contains(q.key_value, 'amenity=' || p.p_amenity)
),
vw0 AS (
  SELECT *, (((lon - p_lon + 540) % 360) - 180) * 0.017453292519943295 AS v_L,
    sin(atan((1 - 0.0033528106647474805) * tan(p_lat * 0.017453292519943295))) AS v_su1,
    sin(atan((1 - 0.0033528106647474805) * tan(lat * 0.017453292519943295))) AS v_su2
  FROM pairs_w
),
vw1 AS (
  SELECT *, sqrt(greatest(0.0, 1 - v_su1 * v_su1)) AS v_cu1, sqrt(greatest(0.0, 1 - v_su2 * v_su2)) AS v_cu2,
    v_L AS v_lam
  FROM vw0
),
vwi0 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vw1
), vwi0b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi0
), vwi0c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi0b
), vwi0d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi0c
),
vwi0e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi0d
),
vwi1 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi0e
), vwi1b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi1
), vwi1c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi1b
), vwi1d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi1c
),
vwi1e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi1d
),
vwi2 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi1e
), vwi2b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi2
), vwi2c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi2b
), vwi2d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi2c
),
vwi2e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi2d
),
vwi3 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi2e
), vwi3b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi3
), vwi3c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi3b
), vwi3d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi3c
),
vwi3e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi3d
),
vwi4 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi3e
), vwi4b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi4
), vwi4c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi4b
), vwi4d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi4c
),
vwi4e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi4d
),
vwi5 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi4e
), vwi5b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi5
), vwi5c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi5b
), vwi5d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi5c
),
vwi5e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi5d
),
vwi6 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi5e
), vwi6b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi6
), vwi6c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi6b
), vwi6d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi6c
),
vwi6e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi6d
),
vwi7 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi6e
), vwi7b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi7
), vwi7c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi7b
), vwi7d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi7c
),
vwi7e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi7d
),
vwi8 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi7e
), vwi8b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi8
), vwi8c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi8b
), vwi8d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi8c
),
vwi8e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi8d
),
vwi9 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi8e
), vwi9b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwi9
), vwi9c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwi9b
), vwi9d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwi9c
),
vwi9e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vwi9d
),
vwz AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vwi9e
), vwzb AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vwz
), vwzc AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vwzb
), vwzd AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vwzc
),
vwu AS (
  SELECT *, v_c2a * ((6378137.0 * 6378137.0 - 6356752.314245179 * 6356752.314245179) / (6356752.314245179 * 6356752.314245179)) AS v_u2 FROM vwzd
), vwab AS (
  SELECT *, 1 + v_u2 / 16384 * (4096 + v_u2 * (-768 + v_u2 * (320 - 175 * v_u2))) AS v_A,
    v_u2 / 1024 * (256 + v_u2 * (-128 + v_u2 * (74 - 47 * v_u2))) AS v_B
  FROM vwu
), vwout AS (
  SELECT * EXCLUDE (v_L, v_su1, v_su2, v_cu1, v_cu2, v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm, v_u2, v_A, v_B),
    CASE WHEN v_ss = 0 THEN 0.0 ELSE 6356752.314245179 * v_A * (v_sig - v_B * v_ss * (v_c2sm + v_B / 4 * (
      v_cs * (-1 + 2 * v_c2sm * v_c2sm) - v_B / 6 * v_c2sm * (-3 + 4 * v_ss * v_ss) * (-3 + 4 * v_c2sm * v_c2sm)))) END
      AS dist_m
  FROM vwab
),
ranked_w AS (
  SELECT * FROM vwout WHERE dist_m <= 5000
  QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY round(dist_m, 2), id, geohash4, amenity) <= 10
),
pairs_c AS (
  SELECT p.*, q.* FROM probes p JOIN places q ON abs(p.p_lat - q.lat) <= 0.045670863855879325
  WHERE q.geohash4 = p.p_cell AND q.amenity = p.p_amenity
),
vc0 AS (
  SELECT *, (((lon - p_lon + 540) % 360) - 180) * 0.017453292519943295 AS v_L,
    sin(atan((1 - 0.0033528106647474805) * tan(p_lat * 0.017453292519943295))) AS v_su1,
    sin(atan((1 - 0.0033528106647474805) * tan(lat * 0.017453292519943295))) AS v_su2
  FROM pairs_c
),
vc1 AS (
  SELECT *, sqrt(greatest(0.0, 1 - v_su1 * v_su1)) AS v_cu1, sqrt(greatest(0.0, 1 - v_su2 * v_su2)) AS v_cu2,
    v_L AS v_lam
  FROM vc0
),
vci0 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vc1
), vci0b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci0
), vci0c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci0b
), vci0d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci0c
),
vci0e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci0d
),
vci1 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci0e
), vci1b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci1
), vci1c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci1b
), vci1d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci1c
),
vci1e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci1d
),
vci2 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci1e
), vci2b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci2
), vci2c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci2b
), vci2d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci2c
),
vci2e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci2d
),
vci3 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci2e
), vci3b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci3
), vci3c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci3b
), vci3d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci3c
),
vci3e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci3d
),
vci4 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci3e
), vci4b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci4
), vci4c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci4b
), vci4d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci4c
),
vci4e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci4d
),
vci5 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci4e
), vci5b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci5
), vci5c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci5b
), vci5d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci5c
),
vci5e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci5d
),
vci6 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci5e
), vci6b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci6
), vci6c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci6b
), vci6d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci6c
),
vci6e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci6d
),
vci7 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci6e
), vci7b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci7
), vci7c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci7b
), vci7d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci7c
),
vci7e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci7d
),
vci8 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci7e
), vci8b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci8
), vci8c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci8b
), vci8d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci8c
),
vci8e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci8d
),
vci9 AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci8e
), vci9b AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vci9
), vci9c AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vci9b
), vci9d AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vci9c
),
vci9e AS (
  SELECT * EXCLUDE (v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm),
    v_L + (1 - (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a)))) * 0.0033528106647474805 * v_sa * (v_sig
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_ss * (v_c2sm
      + (0.0033528106647474805 / 16 * v_c2a * (4 + 0.0033528106647474805 * (4 - 3 * v_c2a))) * v_cs * (-1 + 2 * v_c2sm * v_c2sm))) AS v_lam
  FROM vci9d
),
vcz AS (
  SELECT *,
    sqrt(pow(v_cu2 * sin(v_lam), 2) + pow(v_cu1 * v_su2 - v_su1 * v_cu2 * cos(v_lam), 2)) AS v_ss,
    v_su1 * v_su2 + v_cu1 * v_cu2 * cos(v_lam) AS v_cs
  FROM vci9e
), vczb AS (
  SELECT *, atan2(v_ss, v_cs) AS v_sig,
    CASE WHEN v_ss = 0 THEN 0.0 ELSE v_cu1 * v_cu2 * sin(v_lam) / v_ss END AS v_sa
  FROM vcz
), vczc AS (
  SELECT *, 1 - v_sa * v_sa AS v_c2a FROM vczb
), vczd AS (
  SELECT *, CASE WHEN v_c2a = 0 THEN 0.0 ELSE v_cs - 2 * v_su1 * v_su2 / v_c2a END AS v_c2sm FROM vczc
),
vcu AS (
  SELECT *, v_c2a * ((6378137.0 * 6378137.0 - 6356752.314245179 * 6356752.314245179) / (6356752.314245179 * 6356752.314245179)) AS v_u2 FROM vczd
), vcab AS (
  SELECT *, 1 + v_u2 / 16384 * (4096 + v_u2 * (-768 + v_u2 * (320 - 175 * v_u2))) AS v_A,
    v_u2 / 1024 * (256 + v_u2 * (-128 + v_u2 * (74 - 47 * v_u2))) AS v_B
  FROM vcu
), vcout AS (
  SELECT * EXCLUDE (v_L, v_su1, v_su2, v_cu1, v_cu2, v_lam, v_ss, v_cs, v_sig, v_sa, v_c2a, v_c2sm, v_u2, v_A, v_B),
    CASE WHEN v_ss = 0 THEN 0.0 ELSE 6356752.314245179 * v_A * (v_sig - v_B * v_ss * (v_c2sm + v_B / 4 * (
      v_cs * (-1 + 2 * v_c2sm * v_c2sm) - v_B / 6 * v_c2sm * (-3 + 4 * v_ss * v_ss) * (-3 + 4 * v_c2sm * v_c2sm)))) END
      AS dist_m
  FROM vcab
),
ranked_c AS (
  SELECT * FROM vcout WHERE round(dist_m, 2) < 5000
  QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY round(dist_m, 2), id, geohash4, amenity) <= 10
)
SELECT w.position_id, w.geohash4, w.amenity, w.id,
  CASE WHEN w.geohash4 <> w.p_cell THEN 'other_cell'
       WHEN w.amenity <> w.p_amenity THEN 'amenity_column'
       ELSE 'rank_or_rounding' END AS reason
FROM ranked_w w
WHERE NOT EXISTS (SELECT 1 FROM ranked_c c WHERE c.position_id = w.position_id AND c.geohash4 = w.geohash4
                  AND c.amenity = w.amenity AND c.id = w.id)
