-- Per tag on at least 500 current questions, the five users with most accepted answers on it.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), qt AS (
  SELECT DISTINCT id, accepted_answer_id, unnest(string_split(tags, '|')) AS tag FROM cur WHERE tags IS NOT NULL
), popular AS (SELECT tag FROM qt WHERE tag <> '' GROUP BY tag HAVING count(*) >= 500),
a AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(owner_user_id) AS owner_user_id
  FROM answers WHERE id IS NOT NULL GROUP BY id
), per AS (
  SELECT qt.tag, a.owner_user_id AS user_id, count(*) AS answers,
    count(*) FILTER (WHERE a.id = qt.accepted_answer_id) AS accepted
  FROM a JOIN qt ON a.parent_id = qt.id JOIN popular p ON p.tag = qt.tag
  WHERE a.owner_user_id IS NOT NULL GROUP BY 1, 2
)
SELECT tag, CAST(rank AS BIGINT) AS rank, user_id, CAST(answers AS BIGINT) AS answers, CAST(accepted AS BIGINT) AS accepted
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY accepted DESC, answers DESC, user_id) AS rank FROM per)
WHERE rank <= 5
