-- Acceptance of 2022's questions by body length, edit status within 2022 and score sign.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT * FROM cur WHERE creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), edited AS (
  SELECT DISTINCT post_id FROM post_history WHERE post_history_type_id IN (4, 5, 6)
    AND creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), f AS (
  SELECT s.accepted_answer_id,
    CASE WHEN length(s.body) < 500 THEN '1. Short (< 500 chars)'
         WHEN length(s.body) <= 1500 THEN '2. Medium (500-1.5k chars)'
         ELSE '3. Long (> 1.5k chars)' END AS len_b,
    CASE WHEN e.post_id IS NULL THEN 'Original (Never Edited)' ELSE 'Curated (Edited > 0)' END AS cur_b,
    CASE WHEN s.score < 0 THEN 'Negative Score' WHEN s.score = 0 THEN 'Zero Score'
         ELSE 'Positive Score' END AS score_b
  FROM scope s LEFT JOIN edited e ON s.id = e.post_id
), u AS (
  SELECT 'Body Length' AS factor_type, len_b AS factor_value, accepted_answer_id FROM f
  UNION ALL SELECT 'Curation Status', cur_b, accepted_answer_id FROM f
  UNION ALL SELECT 'Community Score', score_b, accepted_answer_id FROM f
)
SELECT factor_type, factor_value,
  CAST((2 * 10000 * count(accepted_answer_id) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
    AS accepted_rate
FROM u GROUP BY 1, 2 ORDER BY factor_type, accepted_rate DESC, factor_value
