-- Answerer-to-asker edges with answer and accepted counts and reciprocity.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(owner_user_id) AS owner_user_id
  FROM answers WHERE id IS NOT NULL GROUP BY id
), e AS (
  SELECT a.owner_user_id AS answerer_id, q.owner_user_id AS asker_id, count(*) AS answers,
    count(*) FILTER (WHERE a.id = q.accepted_answer_id) AS accepted
  FROM a JOIN cur q ON a.parent_id = q.id
  WHERE a.owner_user_id IS NOT NULL AND q.owner_user_id IS NOT NULL AND a.owner_user_id <> q.owner_user_id
  GROUP BY 1, 2
)
SELECT e.answerer_id, e.asker_id, CAST(e.answers AS BIGINT) AS answers, CAST(e.accepted AS BIGINT) AS accepted,
  r.answerer_id IS NOT NULL AS reciprocal
FROM e LEFT JOIN e r ON r.answerer_id = e.asker_id AND r.asker_id = e.answerer_id
