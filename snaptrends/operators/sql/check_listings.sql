-- Computes listings breaking a store rule, with the first rule broken.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
SELECT * FROM (
  SELECT l.listing_id, l.title_id, l.run_id,
         CASE WHEN l.name IS NULL THEN 'name null'
              WHEN l.uploaded_at IS NULL THEN 'uploaded_at null'
              WHEN l.size_bytes IS NULL THEN 'size_bytes null'
              WHEN l.run_id IS NULL THEN 'run_id null'
              WHEN length(rtrim(l.name, ' ')) > 100 THEN 'name too long'
              WHEN l.title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM titles t WHERE t.title_id = l.title_id) THEN 'unknown title'
              WHEN NOT EXISTS (SELECT 1 FROM crawl_runs c WHERE c.run_id = l.run_id) THEN 'unknown run'
         END AS reject_reason
  FROM listings l
) WHERE reject_reason IS NOT NULL
