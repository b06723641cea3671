-- Computes the exact number of distinct listings with linked counters per title.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH linked AS (
  SELECT DISTINCT s.listing_id, s.run_id, s.supply, s.demand, l.title_id, r.taken_at
  FROM listing_stats s
  JOIN listings l ON l.listing_id = s.listing_id
  JOIN crawl_runs r ON r.run_id = s.run_id
  WHERE l.title_id IN (SELECT title_id FROM titles)
)
SELECT title_id, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings FROM linked GROUP BY title_id
