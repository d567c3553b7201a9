-- Per year, accepted answers that are also their question's best-scored answer.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(score) AS score
  FROM answers WHERE id IS NOT NULL GROUP BY id
), best AS (SELECT parent_id, max(score) AS best FROM a GROUP BY parent_id),
j AS (
  SELECT q.creation_date, coalesce(acc.score = b.best, false) AS top
  FROM cur q JOIN a acc ON q.accepted_answer_id = acc.id AND acc.parent_id = q.id
  LEFT JOIN best b ON b.parent_id = q.id
)
SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year,
  CAST(count(*) AS BIGINT) AS accepted_questions,
  CAST(count(*) FILTER (WHERE top) AS BIGINT) AS accepted_is_top,
  CAST((2 * 100 * 100 * count(*) FILTER (WHERE top) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS top_pct
FROM j GROUP BY 1 ORDER BY 1
