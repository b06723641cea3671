-- Computes distinct title ids listed in the newest registered run.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest AS (SELECT max(run_id) AS r FROM crawl_runs),
latest AS (
  SELECT DISTINCT l.title_id FROM listing_stats s JOIN listings l ON l.listing_id = s.listing_id, newest
  WHERE s.run_id = newest.r
)
SELECT title_id FROM latest
