-- Computes the listing pages fetched per capture run, in visiting order.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH p AS (
  SELECT DISTINCT run_id,
         CAST(regexp_extract(url, '^https://listings\.example/browse/([0-9]+)/([0-9]+)/9/$', 1) AS INTEGER) AS category,
         CAST(regexp_extract(url, '^https://listings\.example/browse/([0-9]+)/([0-9]+)/9/$', 2) AS INTEGER) AS page_no
  FROM captures
  WHERE body IS NOT NULL AND regexp_matches(url, '^https://listings\.example/browse/[0-9]+/[0-9]+/9/$')
)
SELECT run_id, category, page_no,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY category, page_no) AS INTEGER) AS page_order
FROM p WHERE page_no BETWEEN 0 AND 9
