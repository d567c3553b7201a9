-- The 100 users with most accepted answers among their answers of 2022.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), acc AS (SELECT DISTINCT accepted_answer_id AS id FROM cur WHERE accepted_answer_id IS NOT NULL),
a AS (
  SELECT id, any_value(owner_user_id) AS owner_user_id FROM answers
  WHERE id IS NOT NULL AND creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00' GROUP BY id
), per AS (
  SELECT a.owner_user_id AS user_id, count(*) AS answers, count(acc.id) AS accepted
  FROM a LEFT JOIN acc ON a.id = acc.id WHERE a.owner_user_id IS NOT NULL GROUP BY 1
  ORDER BY accepted DESC, answers DESC, user_id ASC LIMIT 100
)
SELECT p.user_id, u.display_name, CAST(p.answers AS BIGINT) AS answers, CAST(p.accepted AS BIGINT) AS accepted,
  CAST((2 * 10000 * p.accepted + p.answers) // (2 * p.answers) AS DOUBLE) / 10000 AS acceptance_rate
FROM per p LEFT JOIN users u ON p.user_id = u.id
ORDER BY accepted DESC, answers DESC, user_id ASC
