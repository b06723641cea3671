-- Finds sightings of at least 100 and three times the listing's mean total of the 24 hours before.
WITH s AS (
  SELECT DISTINCT c.listing_id, c.run_id, r.taken_at, CAST(c.supply AS BIGINT) + c.demand AS total
  FROM listing_stats c JOIN crawl_runs r ON r.run_id = c.run_id WHERE r.taken_at IS NOT NULL
),
p AS (
  SELECT a.listing_id, a.run_id, a.total, CAST(sum(b.total) AS HUGEINT) AS past, count(*) AS n
  FROM s a JOIN s b ON b.listing_id = a.listing_id AND b.taken_at < a.taken_at
                   AND b.taken_at > a.taken_at - INTERVAL 24 HOUR
  WHERE a.total >= 100
  GROUP BY a.listing_id, a.run_id, a.total
)
SELECT p.listing_id, p.run_id, l.title_id, p.total,
       CAST((2 * p.past + p.n) // (2 * p.n) AS BIGINT) AS usual, p.n AS sightings
FROM p LEFT JOIN listings l ON l.listing_id = p.listing_id
WHERE p.total * p.n >= 3 * p.past
