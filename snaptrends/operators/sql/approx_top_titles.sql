-- Computes the ten titles with the highest rounded mean total, exactly.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH newest_run AS (SELECT max(taken_at) AS t FROM crawl_runs),
linked AS (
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
cur AS (SELECT rt.* FROM rt, newest_run WHERE rt.taken_at > newest_run.t - INTERVAL 24 HOUR),
cm AS (
  SELECT title_id, CAST(count(*) AS HUGEINT) AS n, CAST(sum(supply) AS HUGEINT) AS ss,
         CAST(sum(demand) AS HUGEINT) AS sd, CAST(sum(total) AS HUGEINT) AS st
  FROM cur GROUP BY title_id
),
means AS (
  SELECT title_id, CAST(CASE WHEN (ss) >= 0 THEN (2 * (ss) + (n)) // (2 * (n)) ELSE -((2 * (-(ss)) + (n)) // (2 * (n))) END AS BIGINT) AS supply, CAST(CASE WHEN (sd) >= 0 THEN (2 * (sd) + (n)) // (2 * (n)) ELSE -((2 * (-(sd)) + (n)) // (2 * (n))) END AS BIGINT) AS demand, CAST(CASE WHEN (st) >= 0 THEN (2 * (st) + (n)) // (2 * (n)) ELSE -((2 * (-(st)) + (n)) // (2 * (n))) END AS BIGINT) AS total FROM cm
),
top AS (
  SELECT title_id, supply, demand, total,
         CAST(row_number() OVER (ORDER BY total DESC, title_id) AS INTEGER) AS rank
  FROM means ORDER BY total DESC, title_id LIMIT 10
)
SELECT title_id, total, rank FROM top
