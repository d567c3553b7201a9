-- Questions per tag and UTC month with the share of that month's questions.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), m AS (
  SELECT *, CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month FROM cur
), tot AS (SELECT month, count(*) AS n FROM m GROUP BY month),
t AS (SELECT DISTINCT id, month, accepted_answer_id, unnest(string_split(tags, '|')) AS tag FROM m WHERE tags IS NOT NULL)
SELECT t.month, tag, CAST(count(*) AS BIGINT) AS questions, CAST(count(accepted_answer_id) AS BIGINT) AS accepted,
  CAST((2 * 100 * 100 * count(*) + any_value(tot.n)) // (2 * any_value(tot.n)) AS DOUBLE) / 100 AS month_share_pct
FROM t JOIN tot ON t.month = tot.month WHERE tag <> '' GROUP BY t.month, tag
