-- Share of 2022's questions still unanswered after each of days 0 to 30.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), fa AS (SELECT parent_id, min(creation_date) AS f FROM answers GROUP BY parent_id),
q AS (
  SELECT CASE WHEN fa.f IS NOT NULL
    THEN greatest(floor((epoch_us(fa.f) - epoch_us(c.creation_date)) / 86400000000.0), 0) END AS d
  FROM cur c LEFT JOIN fa ON c.id = fa.parent_id
  WHERE c.creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND c.creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), days AS (SELECT range AS day FROM range(0, 31)),
g AS (
  SELECT day, (SELECT count(*) FROM q) AS questions, (SELECT count(*) FROM q WHERE q.d <= day) AS answered
  FROM days
)
SELECT CAST(day AS BIGINT) AS day, CAST(questions AS BIGINT) AS questions, CAST(answered AS BIGINT) AS answered_by_day,
  CAST((2 * 100 * 100 * (questions - answered) + questions) // (2 * nullif(questions, 0)) AS DOUBLE) / 100 AS unanswered_pct
FROM g
