-- Computes per title and run, the summed counters of linked listings over the whole table.
WITH linked AS (
  SELECT DISTINCT s.listing_id, s.run_id, s.supply, s.demand, l.title_id
  FROM listing_stats s
  JOIN listings l ON l.listing_id = s.listing_id
  JOIN crawl_runs r ON r.run_id = s.run_id
  WHERE l.title_id IN (SELECT title_id FROM titles)
)
SELECT title_id, run_id, CAST(sum(supply) AS BIGINT) AS supply, CAST(sum(demand) AS BIGINT) AS demand,
       CAST(sum(supply) + sum(demand) AS BIGINT) AS total
FROM linked GROUP BY title_id, run_id
