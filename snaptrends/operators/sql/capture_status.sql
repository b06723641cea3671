-- Computes per capture run and document kind: documents, failures, URLs, repeats.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH d AS (
  SELECT run_id, url, body,
         CASE WHEN starts_with(url, 'https://listings.example/browse/') THEN 'listing'
              WHEN starts_with(url, 'https://listings.example/item/') THEN 'detail'
              WHEN starts_with(url, 'https://metadata.example/') THEN 'metadata'
              ELSE 'other' END AS kind
  FROM captures
)
SELECT run_id, kind, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE body IS NULL) AS BIGINT) AS failed,
       CAST(count(DISTINCT url) AS BIGINT) AS urls,
       CAST(count(*) - count(DISTINCT url) AS BIGINT) AS repeated
FROM d GROUP BY run_id, kind
