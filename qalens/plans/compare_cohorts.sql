-- Single-tag python and dbt cohorts of 2020 to 2022 side by side.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT * FROM cur WHERE tags IN ('python', 'dbt')
    AND creation_date >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
)
SELECT tags AS technology, CAST(count(*) AS BIGINT) AS total_questions,
  CAST((2 * 100 * sum(answer_count) + count(answer_count)) // (2 * nullif(count(answer_count), 0))
       AS DOUBLE) / 100 AS avg_answers_per_q,
  CAST((2 * 10000 * count(accepted_answer_id) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
    AS accepted_rate,
  round((sum(score)::DOUBLE / nullif(count(score), 0))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE
    AS avg_score,
  CAST((2 * sum(view_count) + count(view_count)) // (2 * nullif(count(view_count), 0)) AS DOUBLE)
    AS avg_views_per_q,
  CAST((2 * 10000 * 1000 * sum(answer_count) + sum(view_count))
       // (2 * nullif(sum(view_count), 0)) AS DOUBLE) / 10000 AS answers_per_1k_views
FROM scope GROUP BY tags ORDER BY total_questions DESC, technology
