-- Arrival order of every answer within its question and whether it is the accepted one.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(creation_date) AS creation_date
  FROM answers WHERE id IS NOT NULL GROUP BY id
)
SELECT a.id AS answer_id, q.id AS question_id,
  CAST(row_number() OVER (PARTITION BY q.id ORDER BY a.creation_date, a.id) AS BIGINT) AS arrival_rank,
  CAST(trunc((epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 60000000.0) AS BIGINT)
    AS minutes_after_question,
  coalesce(a.id = q.accepted_answer_id, false) AS is_accepted
FROM a JOIN cur q ON a.parent_id = q.id
