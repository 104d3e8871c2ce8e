-- The star rating of each saved review page.
WITH ratings AS (
  SELECT page_id, query, fetched_at,
    CASE WHEN regexp_extract(regexp_extract(html, '<span\s[^>]*?\bclass\s*=\s*(?:"csrc sc_rc1"|''csrc sc_rc1'')[^>]*>', 0), '\baria-label\s*=\s*"Star Rating: ([0-9](?:[.,][0-9])?) out of 5', 1) <> ''
      THEN replace(regexp_extract(regexp_extract(html, '<span\s[^>]*?\bclass\s*=\s*(?:"csrc sc_rc1"|''csrc sc_rc1'')[^>]*>', 0), '\baria-label\s*=\s*"Star Rating: ([0-9](?:[.,][0-9])?) out of 5', 1), ',', '.')::DOUBLE
    END AS rating
  FROM review_pages
)
SELECT page_id, query, fetched_at, rating FROM ratings
