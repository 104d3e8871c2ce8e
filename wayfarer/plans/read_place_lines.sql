-- Raw place lines split into named text fields; 8- and 10-field lines only.
WITH split AS (
  SELECT line_id, source_file, rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, string_split(rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '<') AS f
  FROM place_lines
)
SELECT line_id, f[1] AS id, f[2] AS ts, f[3] AS uid, f[4] AS lat, f[5] AS lon, f[6] AS name, f[7] AS tags,
  f[8] AS geohash,
  CASE WHEN len(f) = 10 THEN f[9] END AS rating,
  CASE WHEN len(f) = 10 THEN f[10] END AS rating_ts
FROM split
WHERE len(f) IN (8, 10)
