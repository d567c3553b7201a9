-- Posts whose stored score differs from up votes minus down votes.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), posts AS (
  SELECT id, score, 'question' AS post_type FROM cur
  UNION ALL
  SELECT id, any_value(score), 'answer' FROM answers WHERE id IS NOT NULL GROUP BY id
), v AS (
  SELECT post_id, count(*) FILTER (WHERE vote_type_id = 2) - count(*) FILTER (WHERE vote_type_id = 3) AS s
  FROM votes GROUP BY post_id
)
SELECT p.id AS post_id, p.post_type, p.score AS stored_score,
  CAST(coalesce(v.s, 0) AS BIGINT) AS vote_score, p.score - CAST(coalesce(v.s, 0) AS BIGINT) AS difference
FROM posts p LEFT JOIN v ON p.id = v.post_id
WHERE p.score IS NULL OR p.score <> coalesce(v.s, 0)
