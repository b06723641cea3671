-- Splits each title's change between the last two days by listings that arrived, went and stayed.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs),
linked AS (
  SELECT DISTINCT s.listing_id, s.run_id, s.supply + s.demand AS total, s.supply, l.title_id,
         CASE WHEN r.taken_at > n.t - INTERVAL 24 HOUR THEN 1 WHEN r.taken_at < n.t - INTERVAL 24 HOUR THEN 0 END AS cur
  FROM listing_stats s JOIN listings l ON l.listing_id = s.listing_id JOIN crawl_runs r ON r.run_id = s.run_id, newest_run n
  WHERE l.title_id IN (SELECT title_id FROM titles) AND r.taken_at > n.t - INTERVAL 48 HOUR AND r.taken_at <> n.t - INTERVAL 24 HOUR
),
runs AS (
  SELECT title_id, CAST(count(DISTINCT run_id) FILTER (cur = 1) AS HUGEINT) AS n, CAST(count(DISTINCT run_id) FILTER (cur = 0) AS HUGEINT) AS m,
         CAST(coalesce(sum(total) FILTER (cur = 1), 0) AS HUGEINT) AS a, CAST(coalesce(sum(total) FILTER (cur = 0), 0) AS HUGEINT) AS b
  FROM linked GROUP BY 1 HAVING n > 0 AND m > 0
),
parts AS (
  SELECT title_id, listing_id, count(*) FILTER (cur = 1) AS seen_now, count(*) FILTER (cur = 0) AS seen_before,
         CAST(coalesce(sum(total) FILTER (cur = 1), 0) AS HUGEINT) AS x, CAST(coalesce(sum(total) FILTER (cur = 0), 0) AS HUGEINT) AS y
  FROM linked GROUP BY 1, 2
),
moved AS (SELECT p.*, r.* EXCLUDE (title_id), x * m - y * n AS change FROM parts p JOIN runs r USING (title_id)),
most AS (SELECT * FROM moved QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY abs(change) DESC, listing_id) = 1),
sums AS (
  SELECT title_id, CAST(coalesce(sum(x) FILTER (seen_before = 0), 0) AS DOUBLE) AS arrived, CAST(coalesce(sum(y) FILTER (seen_now = 0), 0) AS DOUBLE) AS gone,
         CAST(coalesce(sum(x) FILTER (seen_now > 0 AND seen_before > 0), 0) AS DOUBLE) AS stayed,
         CAST(coalesce(sum(y) FILTER (seen_now > 0 AND seen_before > 0), 0) AS DOUBLE) AS stayed_prior
  FROM moved GROUP BY 1
)
SELECT title_id, CAST(sign(a * m - b * n) * ((2 * abs(a * m - b * n) + n * m) // (2 * n * m)) AS BIGINT) AS delta,
       arrived / CAST(n AS DOUBLE) AS arrived, gone / CAST(m AS DOUBLE) AS gone, stayed / CAST(n AS DOUBLE) AS stayed,
       stayed_prior / CAST(m AS DOUBLE) AS stayed_prior, listing_id AS driver,
       CAST(sign(change) * ((2 * abs(change) + n * m) // (2 * n * m)) AS BIGINT) AS driver_change
FROM most JOIN sums USING (title_id)
