-- Computes per title, reports in the top ten and its longest consecutive streak.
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
),
ranked AS (
  SELECT as_of_run, as_of_at, title_id, cn, cst, pn, pst, CAST(CASE WHEN (cst) >= 0 THEN (2 * (cst) + (cn)) // (2 * (cn)) ELSE -((2 * (-(cst)) + (cn)) // (2 * (cn))) END AS BIGINT) AS total,
         row_number() OVER (PARTITION BY as_of_run ORDER BY CAST(CASE WHEN (cst) >= 0 THEN (2 * (cst) + (cn)) // (2 * (cn)) ELSE -((2 * (-(cst)) + (cn)) // (2 * (cn))) END AS BIGINT) DESC, title_id) AS rk
  FROM hs WHERE cn > 0
),
reports AS (SELECT * FROM ranked WHERE rk <= 10),
seq AS (SELECT run_id AS as_of_run, row_number() OVER (ORDER BY taken_at, run_id) AS report_no FROM runs),
rep AS (SELECT r.as_of_run, s.report_no, r.title_id, r.rk FROM reports r JOIN seq s ON s.as_of_run = r.as_of_run),
isl AS (SELECT *, report_no - row_number() OVER (PARTITION BY title_id ORDER BY report_no) AS island FROM rep),
streak AS (
  SELECT title_id, island, count(*) AS len, min(report_no) AS start_no, arg_min(as_of_run, report_no) AS start_run
  FROM isl GROUP BY title_id, island
),
best AS (
  SELECT title_id, len, start_run, row_number() OVER (PARTITION BY title_id ORDER BY len DESC, start_no) AS pick
  FROM streak
)
SELECT r.title_id, CAST(count(*) AS BIGINT) AS reports, CAST(any_value(b.len) AS BIGINT) AS longest,
       any_value(b.start_run) AS first_run, CAST(min(r.rk) AS INTEGER) AS best_rank
FROM rep r JOIN best b ON b.title_id = r.title_id AND b.pick = 1
GROUP BY r.title_id
