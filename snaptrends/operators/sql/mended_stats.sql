-- Replaces single zeros between two counters of at least 10 by the mean of these.
WITH s AS (SELECT DISTINCT listing_id, run_id, supply, demand FROM listing_stats),
n AS (
  SELECT *, lag(supply) OVER w AS s0, lead(supply) OVER w AS s1, lag(demand) OVER w AS d0, lead(demand) OVER w AS d1
  FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY run_id)
),
f AS (
  SELECT *, coalesce(supply = 0 AND s0 >= 10 AND s1 >= 10, false) AS supply_mended,
         coalesce(demand = 0 AND d0 >= 10 AND d1 >= 10, false) AS demand_mended
  FROM n
)
SELECT listing_id, run_id,
       CAST(CASE WHEN supply_mended THEN (CAST(s0 AS BIGINT) + s1 + 1) // 2 ELSE supply END AS INTEGER) AS supply,
       CAST(CASE WHEN demand_mended THEN (CAST(d0 AS BIGINT) + d1 + 1) // 2 ELSE demand END AS INTEGER) AS demand,
       supply_mended, demand_mended
FROM f
