-- For each day's new listings, counts those still counted and still supplied on every later day.
WITH seen AS (
  SELECT s.listing_id, CAST(r.taken_at AS DATE) AS day, max(CASE WHEN s.supply > 0 THEN 1 ELSE 0 END) AS supplied
  FROM listing_stats s JOIN crawl_runs r ON r.run_id = s.run_id
  WHERE r.taken_at IS NOT NULL GROUP BY 1, 2
),
born AS (SELECT listing_id, min(day) AS cohort FROM seen GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM born GROUP BY 1),
days AS (SELECT DISTINCT day FROM seen),
counts AS (SELECT b.cohort, s.day, count(*) AS counted, sum(s.supplied) AS supplied FROM seen s JOIN born b USING (listing_id) GROUP BY 1, 2)
SELECT z.cohort, CAST(d.day - z.cohort AS INTEGER) AS age, z.size,
       coalesce(c.counted, 0) AS counted, CAST(coalesce(c.supplied, 0) AS BIGINT) AS supplied
FROM sizes z JOIN days d ON d.day >= z.cohort LEFT JOIN counts c ON c.cohort = z.cohort AND c.day = d.day
