-- Computes every title's change in mean total as of every stored run.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH linked AS (
  SELECT DISTINCT s.listing_id, s.run_id, s.supply, s.demand, l.title_id, r.taken_at
  FROM listing_stats s
  JOIN listings l ON l.listing_id = s.listing_id
  JOIN crawl_runs r ON r.run_id = s.run_id
  WHERE l.title_id IN (SELECT title_id FROM titles)
),
rt AS (
  SELECT title_id, run_id, any_value(taken_at) AS taken_at,
         CAST(sum(supply) AS BIGINT) AS supply, CAST(sum(demand) AS BIGINT) AS demand,
         CAST(sum(supply) + sum(demand) AS BIGINT) AS total
  FROM linked GROUP BY title_id, run_id
),
runs AS (SELECT run_id, taken_at FROM crawl_runs WHERE taken_at IS NOT NULL),
pairs AS (
  SELECT a.run_id AS as_of_run, a.taken_at AS as_of_at, v.run_id,
         CASE WHEN v.taken_at > a.taken_at - INTERVAL 24 HOUR THEN 'c' ELSE 'p' END AS period
  FROM runs a JOIN runs v
    ON v.taken_at <= a.taken_at AND v.taken_at > a.taken_at - INTERVAL 48 HOUR
   AND v.taken_at <> a.taken_at - INTERVAL 24 HOUR
),
hs AS (
  SELECT p.as_of_run, any_value(p.as_of_at) AS as_of_at, rt.title_id,
         CAST(count(*) FILTER (WHERE p.period = 'c') AS HUGEINT) AS cn,
         CAST(coalesce(sum(rt.total) FILTER (WHERE p.period = 'c'), 0) AS HUGEINT) AS cst,
         CAST(count(*) FILTER (WHERE p.period = 'p') AS HUGEINT) AS pn,
         CAST(coalesce(sum(rt.total) FILTER (WHERE p.period = 'p'), 0) AS HUGEINT) AS pst
  FROM rt JOIN pairs p ON p.run_id = rt.run_id
  GROUP BY p.as_of_run, rt.title_id
)
SELECT as_of_run, title_id, CAST(CASE WHEN (pst) >= 0 THEN (2 * (pst) + (pn)) // (2 * (pn)) ELSE -((2 * (-(pst)) + (pn)) // (2 * (pn))) END AS BIGINT) AS prior_total, CAST(CASE WHEN (cst) >= 0 THEN (2 * (cst) + (cn)) // (2 * (cn)) ELSE -((2 * (-(cst)) + (cn)) // (2 * (cn))) END AS BIGINT) AS total,
       CAST(CASE WHEN (cst * pn - pst * cn) >= 0 THEN (2 * (cst * pn - pst * cn) + (cn * pn)) // (2 * (cn * pn)) ELSE -((2 * (-(cst * pn - pst * cn)) + (cn * pn)) // (2 * (cn * pn))) END AS BIGINT) AS delta
FROM hs WHERE cn > 0 AND pn > 0
