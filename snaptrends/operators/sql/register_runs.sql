-- Computes new crawl runs for capture runs not yet stored.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
SELECT run_id, min(taken_at) AS taken_at FROM captures
WHERE run_id NOT IN (SELECT run_id FROM crawl_runs) GROUP BY run_id
