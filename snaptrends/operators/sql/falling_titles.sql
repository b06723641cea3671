-- Computes the ten titles by delta ASC of the change in mean total, with metadata.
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
pri AS (SELECT rt.* FROM rt, newest_run WHERE rt.taken_at > newest_run.t - INTERVAL 48 HOUR AND rt.taken_at < newest_run.t - INTERVAL 24 HOUR),
cm AS (
  SELECT title_id, CAST(count(*) AS HUGEINT) AS n, CAST(sum(supply) AS HUGEINT) AS ss,
         CAST(sum(demand) AS HUGEINT) AS sd, CAST(sum(total) AS HUGEINT) AS st
  FROM cur GROUP BY title_id
),
pm AS (
  SELECT title_id, CAST(count(*) AS HUGEINT) AS n, CAST(sum(total) AS HUGEINT) AS st
  FROM pri GROUP BY title_id
),
delta AS (
  SELECT cm.title_id, CAST(CASE WHEN (pm.st) >= 0 THEN (2 * (pm.st) + (pm.n)) // (2 * (pm.n)) ELSE -((2 * (-(pm.st)) + (pm.n)) // (2 * (pm.n))) END AS BIGINT) AS prior_total, CAST(CASE WHEN (cm.st) >= 0 THEN (2 * (cm.st) + (cm.n)) // (2 * (cm.n)) ELSE -((2 * (-(cm.st)) + (cm.n)) // (2 * (cm.n))) END AS BIGINT) AS total,
         CAST(CASE WHEN (cm.st * pm.n - pm.st * cm.n) >= 0 THEN (2 * (cm.st * pm.n - pm.st * cm.n) + (cm.n * pm.n)) // (2 * (cm.n * pm.n)) ELSE -((2 * (-(cm.st * pm.n - pm.st * cm.n)) + (cm.n * pm.n)) // (2 * (cm.n * pm.n))) END AS BIGINT) AS delta
  FROM cm JOIN pm ON pm.title_id = cm.title_id
),
best AS (
  SELECT *, CAST(row_number() OVER (ORDER BY delta ASC, title_id) AS INTEGER) AS rank
  FROM delta ORDER BY delta ASC, title_id LIMIT 10
)
SELECT best.title_id, best.prior_total, best.total, best.delta, t.title, t.released, t.rating, t.votes, t.critic_score, t.critic_reviews, t.audience_score, t.audience_reviews, t.media_url, t.run_id, best.rank
FROM best JOIN titles t ON t.title_id = best.title_id
