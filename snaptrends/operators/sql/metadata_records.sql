-- Computes cleaned metadata of captured responses that found their title.
-- Exact rounding: round(p / q) = sign(p) * ((2|p| + q) div 2q), halves away from zero.
WITH d AS (
  SELECT run_id, CAST(regexp_extract(url, '^https://metadata\.example/tt([0-9]+)$', 1) AS BIGINT) AS title_id, body
  FROM captures
  WHERE body IS NOT NULL AND regexp_matches(url, '^https://metadata\.example/tt[0-9]+$') AND json_valid(body)
),
e AS (
  SELECT run_id, title_id,
         json_extract(body, '$.entity.found') AS found,
         json_extract_string(body, '$.entity.title') AS title,
         json_extract_string(body, '$.entity.released') AS released_text,
         json_extract_string(body, '$.entity.rating') AS rating,
         json_extract_string(body, '$.entity.votes') AS votes,
         json_extract_string(body, '$.entity.critic_score') AS critic_score,
         json_extract_string(body, '$.entity.critic_reviews') AS critic_reviews,
         json_extract_string(body, '$.entity.audience_score') AS audience_score,
         json_extract_string(body, '$.entity.audience_reviews') AS audience_reviews,
         json_extract_string(body, '$.entity.media_url') AS media_url
  FROM d
),
n AS (
  SELECT run_id, title_id, title,
         CASE WHEN released_text IS NULL THEN NULL
              ELSE coalesce(CAST(try_strptime(released_text, '%Y-%m-%d') AS DATE),
                            CAST(try_strptime(released_text, '%d %b %Y') AS DATE)) END AS released,
         released_text,
         CAST(coalesce(nullif(regexp_replace(coalesce(rating, ''), '[^0-9]', '', 'g'), ''), '0') AS HUGEINT) AS rating,
         CAST(coalesce(nullif(regexp_replace(coalesce(votes, ''), '[^0-9]', '', 'g'), ''), '0') AS HUGEINT) AS votes,
         CAST(coalesce(nullif(regexp_replace(coalesce(critic_score, ''), '[^0-9]', '', 'g'), ''), '0') AS HUGEINT) AS critic_score,
         CAST(coalesce(nullif(regexp_replace(coalesce(critic_reviews, ''), '[^0-9]', '', 'g'), ''), '0') AS HUGEINT) AS critic_reviews,
         CAST(coalesce(nullif(regexp_replace(coalesce(audience_score, ''), '[^0-9]', '', 'g'), ''), '0') AS HUGEINT) AS audience_score,
         CAST(coalesce(nullif(regexp_replace(coalesce(audience_reviews, ''), '[^0-9]', '', 'g'), ''), '0') AS HUGEINT) AS audience_reviews,
         coalesce(nullif(regexp_extract(media_url, 'src="([^"]+)"', 1), ''), media_url) AS media_url
  FROM e WHERE json_type(found) = 'BOOLEAN' AND CAST(found AS BOOLEAN)
)
SELECT DISTINCT title_id, run_id, title, released, CAST(rating AS INTEGER) AS rating, CAST(votes AS INTEGER) AS votes,
       CAST(critic_score AS INTEGER) AS critic_score, CAST(critic_reviews AS INTEGER) AS critic_reviews,
       CAST(audience_score AS INTEGER) AS audience_score, CAST(audience_reviews AS INTEGER) AS audience_reviews, media_url
FROM n
WHERE (released_text IS NULL OR released IS NOT NULL)
  AND greatest(rating, votes, critic_score, critic_reviews, audience_score, audience_reviews) <= 2147483647
