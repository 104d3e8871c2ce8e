-- The search token bag of every 8- or 10-field place line.
WITH split AS (
  SELECT line_id, source_file, rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, string_split(rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '<') AS f
  FROM place_lines
)
SELECT line_id, list_concat(list_filter(regexp_split_to_array(lower(f[6]), '[^\p{L}\p{N}_]+'), lambda w: w <> ''), list_transform(list_filter(string_split(f[7], '|'), lambda t: t <> ''), lambda t: regexp_replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '[''",{}]', '', 'g'))) AS tokens
FROM split WHERE len(f) IN (8, 10)
