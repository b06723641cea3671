-- Computes stored trailer links with embed markup unwrapped.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
SELECT title_id, coalesce(nullif(regexp_extract(media_url, 'src="([^"]+)"', 1), ''), media_url) AS media_url
FROM titles
