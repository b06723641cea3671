-- Computes titles last refreshed more than seven days before the newest run.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs),
stale AS (
  SELECT t.title_id, t.run_id, r.taken_at AS refreshed_at
  FROM titles t JOIN crawl_runs r ON r.run_id = t.run_id, newest_run
  WHERE r.taken_at < newest_run.t - INTERVAL 7 DAY
)
SELECT title_id, run_id, refreshed_at FROM stale
