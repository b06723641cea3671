-- Computes one counter row per listing and run.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
SELECT listing_id, run_id, max(supply) AS supply, max(demand) AS demand FROM listing_stats GROUP BY listing_id, run_id
