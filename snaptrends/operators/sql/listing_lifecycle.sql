-- Computes first and last sighting, runs and peak counters per listing.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH r AS (
  SELECT DISTINCT s.listing_id, s.supply, s.demand, s.run_id, c.taken_at
  FROM listing_stats s JOIN crawl_runs c ON c.run_id = s.run_id WHERE c.taken_at IS NOT NULL
)
SELECT listing_id, min(taken_at) AS first_seen, max(taken_at) AS last_seen,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs, max(supply) AS peak_supply, max(demand) AS peak_demand
FROM r GROUP BY listing_id
