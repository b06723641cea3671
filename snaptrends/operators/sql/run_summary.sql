-- Computes per-run listings, linked and unknown shares and summed counters.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH r AS (SELECT DISTINCT listing_id, supply, demand, run_id FROM listing_stats),
per AS (
  SELECT r.run_id, r.listing_id, sum(r.supply) AS s, sum(r.demand) AS d,
         bool_or(l.title_id IS NOT NULL AND l.title_id IN (SELECT title_id FROM titles)) AS linked,
         bool_or(l.listing_id IS NULL) AS unknown
  FROM r LEFT JOIN listings l ON l.listing_id = r.listing_id
  GROUP BY r.run_id, r.listing_id
),
agg AS (
  SELECT run_id, count(*) AS listings, sum(CAST(linked AS INTEGER)) AS linked,
         sum(CAST(unknown AS INTEGER)) AS unknown, sum(s) AS supply, sum(d) AS demand
  FROM per GROUP BY run_id
)
SELECT c.run_id, c.taken_at, CAST(coalesce(a.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(a.linked, 0) AS BIGINT) AS linked, CAST(coalesce(a.unknown, 0) AS BIGINT) AS unknown,
       CAST(coalesce(a.supply, 0) AS BIGINT) AS supply, CAST(coalesce(a.demand, 0) AS BIGINT) AS demand
FROM crawl_runs c LEFT JOIN agg a ON a.run_id = c.run_id
