-- Good and rejected place lines per source file and reason.
WITH split AS (
  SELECT line_id, source_file, rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, string_split(rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '<') AS f
  FROM place_lines
),
validated AS (
  SELECT line_id, source_file, text, len(f)::INTEGER AS n_fields,
    CASE WHEN regexp_full_match(text, 'N rows: [0-9]+') THEN 'progress'
         WHEN len(f) <> 10 THEN 'field_count'
         WHEN NOT regexp_full_match(f[4], '-?[0-9]+\.[0-9]+') OR NOT regexp_full_match(f[5], '-?[0-9]+\.[0-9]+') THEN 'coordinate'
    END AS reject_reason
  FROM split
)
SELECT source_file, coalesce(reject_reason, 'good') AS reason, count(*) AS n_lines,
  count(DISTINCT split_part(text, '<', 1)) AS n_ids
FROM validated
GROUP BY ALL
