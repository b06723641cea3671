-- Computes the age in minutes of every run at the newest run's time.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs),
aged AS (
  SELECT run_id, taken_at,
         CAST(floor((date_diff('millisecond', taken_at, newest_run.t) + 30000) / 60000.0) AS BIGINT) AS age_minutes
  FROM crawl_runs, newest_run WHERE taken_at IS NOT NULL
)
SELECT run_id, taken_at, age_minutes, age_minutes >= 60 AS is_stale FROM aged
