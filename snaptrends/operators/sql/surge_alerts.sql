-- Joins each listing's surges into alerts that end once the listing has been calm for more than a day.
WITH s AS (
  SELECT DISTINCT c.listing_id, c.run_id, r.taken_at, CAST(c.supply AS BIGINT) + c.demand AS total
  FROM listing_stats c JOIN crawl_runs r ON r.run_id = c.run_id WHERE r.taken_at IS NOT NULL
),
surges AS (
  SELECT a.listing_id, a.run_id, a.taken_at, a.total
  FROM s a JOIN s b ON b.listing_id = a.listing_id AND b.taken_at < a.taken_at AND b.taken_at > a.taken_at - INTERVAL 24 HOUR
  WHERE a.total >= 100
  GROUP BY ALL HAVING a.total * count(*) >= 3 * CAST(sum(b.total) AS HUGEINT)
),
marked AS (
  SELECT *, CASE WHEN taken_at > lag(taken_at) OVER (PARTITION BY listing_id ORDER BY taken_at, run_id) + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS begins
  FROM surges
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY listing_id ORDER BY taken_at, run_id) AS alert FROM marked)
SELECT n.listing_id, any_value(l.title_id) AS title_id, min(taken_at) AS opened_at, max(taken_at) AS last_at,
       count(*) AS surges, max(total) AS peak, (SELECT max(taken_at) FROM crawl_runs) > max(taken_at) + INTERVAL 24 HOUR AS closed
FROM numbered n LEFT JOIN listings l ON l.listing_id = n.listing_id
GROUP BY n.listing_id, alert
