-- Computes the runs of the trailing 24 hours ending at the newest run.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs)
SELECT run_id, taken_at FROM crawl_runs, newest_run WHERE taken_at > newest_run.t - INTERVAL 24 HOUR
