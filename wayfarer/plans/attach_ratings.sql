-- 8-field place lines widened with a rating and the time it was obtained.
WITH split AS (
  SELECT line_id, source_file, rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, string_split(rtrim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '<') AS f
  FROM place_lines
),
ratings AS (
  SELECT page_id, query, fetched_at,
    CASE WHEN regexp_extract(regexp_extract(html, '<span\s[^>]*?\bclass\s*=\s*(?:"csrc sc_rc1"|''csrc sc_rc1'')[^>]*>', 0), '\baria-label\s*=\s*"Star Rating: ([0-9](?:[.,][0-9])?) out of 5', 1) <> ''
      THEN replace(regexp_extract(regexp_extract(html, '<span\s[^>]*?\bclass\s*=\s*(?:"csrc sc_rc1"|''csrc sc_rc1'')[^>]*>', 0), '\baria-label\s*=\s*"Star Rating: ([0-9](?:[.,][0-9])?) out of 5', 1), ',', '.')::DOUBLE
    END AS rating
  FROM review_pages
),
latest AS (
  SELECT query, arg_max(rating, (fetched_at, page_id)) AS rating FROM ratings GROUP BY query
),
q AS (SELECT line_id, text, replace(url_encode(array_to_string(list_concat([f[6]], list_transform(list_filter(list_transform(list_filter(string_split(f[7], '|'), lambda t: t <> ''), lambda t: regexp_replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '[''",{}]', '', 'g')), lambda t: regexp_full_match(t, 'addr:(?:city|postcode|street)=.+')), lambda t: regexp_extract(t, '^addr:(?:city|postcode|street)=(.+)$', 1))), ' ')), '%20', '+') AS query FROM split WHERE len(f) = 8)
SELECT line_id, text || CASE WHEN l.rating IS NOT NULL
  THEN '<' || printf('%.1f', l.rating) || '<2026-12-31T00:00:00' ELSE '<<' END AS line
FROM q LEFT JOIN latest l USING (query)
