-- Computes registered runs without counters.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
SELECT run_id, taken_at FROM crawl_runs WHERE run_id NOT IN (SELECT DISTINCT run_id FROM listing_stats)
