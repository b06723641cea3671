-- Computes the ten most popular current-window listings that reach no title report.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs),
cur AS (SELECT run_id FROM crawl_runs, newest_run WHERE taken_at > newest_run.t - INTERVAL 24 HOUR),
r AS (SELECT DISTINCT listing_id, supply, demand, run_id FROM listing_stats WHERE run_id IN (SELECT run_id FROM cur)),
per AS (
  SELECT listing_id, CAST(sum(CAST(supply AS BIGINT) + demand) AS HUGEINT) AS st, CAST(count(*) AS HUGEINT) AS n
  FROM r GROUP BY listing_id
),
cls AS (
  SELECT per.listing_id,
         CASE WHEN l.listing_id IS NULL THEN 'unknown listing'
              WHEN l.title_id IS NULL THEN 'no title'
              WHEN l.title_id NOT IN (SELECT title_id FROM titles) THEN 'unknown title' END AS reason,
         CAST(CASE WHEN (st) >= 0 THEN (2 * (st) + (n)) // (2 * (n)) ELSE -((2 * (-(st)) + (n)) // (2 * (n))) END AS BIGINT) AS total
  FROM per LEFT JOIN listings l ON l.listing_id = per.listing_id
)
SELECT listing_id, reason, total,
       CAST(row_number() OVER (ORDER BY total DESC, listing_id) AS INTEGER) AS rank
FROM cls WHERE reason IS NOT NULL ORDER BY total DESC, listing_id LIMIT 10
