-- Volume share and acceptance of 2022's questions asked on UTC weekends against weekdays.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT CASE WHEN dayofweek(creation_date AT TIME ZONE 'UTC') IN (0, 6) THEN 'Weekend'
              ELSE 'Weekday' END AS day_type, accepted_answer_id
  FROM cur WHERE creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), g AS (
  SELECT day_type, count(*) AS n, count(accepted_answer_id) AS acc FROM scope GROUP BY 1
)
SELECT day_type, CAST(n AS BIGINT) AS total_questions,
  CAST((2 * 100 * 100 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100
    AS volume_share_pct,
  CAST((2 * 10000 * acc + n) // (2 * n) AS DOUBLE) / 10000 AS accepted_rate
FROM g ORDER BY accepted_rate DESC, day_type
