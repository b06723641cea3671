-- Computes up to ten stale titles still listed in the newest run.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs),
stale AS (
  SELECT t.title_id, t.run_id, r.taken_at AS refreshed_at
  FROM titles t JOIN crawl_runs r ON r.run_id = t.run_id, newest_run
  WHERE r.taken_at < newest_run.t - INTERVAL 7 DAY
),
newest AS (SELECT max(run_id) AS r FROM crawl_runs),
latest AS (
  SELECT DISTINCT l.title_id FROM listing_stats s JOIN listings l ON l.listing_id = s.listing_id, newest
  WHERE s.run_id = newest.r
)
SELECT title_id, refreshed_at,
       CAST(row_number() OVER (ORDER BY refreshed_at, title_id) AS INTEGER) AS rank
FROM stale WHERE title_id IN (SELECT title_id FROM latest WHERE title_id IS NOT NULL)
ORDER BY refreshed_at, title_id LIMIT 10
