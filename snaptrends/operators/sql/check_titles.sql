-- Computes titles breaking a store rule, with the first rule broken.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
SELECT * FROM (
  SELECT t.title_id, t.run_id,
         CASE WHEN t.run_id IS NULL THEN 'run_id null'
              WHEN length(rtrim(t.title, ' ')) > 100 THEN 'title too long'
              WHEN length(rtrim(t.media_url, ' ')) > 100 THEN 'media_url too long'
              WHEN NOT EXISTS (SELECT 1 FROM crawl_runs c WHERE c.run_id = t.run_id) THEN 'unknown run'
         END AS reject_reason
  FROM titles t
) WHERE reject_reason IS NOT NULL
