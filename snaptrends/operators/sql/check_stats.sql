-- Computes distinct counter rows breaking a store rule, with the first rule broken.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH r AS (SELECT DISTINCT listing_id, supply, demand, run_id FROM listing_stats)
SELECT * FROM (
  SELECT r.listing_id, r.supply, r.demand, r.run_id,
         CASE WHEN r.listing_id IS NULL THEN 'listing_id null'
              WHEN r.run_id IS NULL THEN 'run_id null'
              WHEN r.supply IS NULL THEN 'supply null'
              WHEN r.demand IS NULL THEN 'demand null'
              WHEN NOT EXISTS (SELECT 1 FROM listings l WHERE l.listing_id = r.listing_id) THEN 'unknown listing'
              WHEN NOT EXISTS (SELECT 1 FROM crawl_runs c WHERE c.run_id = r.run_id) THEN 'unknown run'
         END AS reject_reason
  FROM r
) WHERE reject_reason IS NOT NULL
