-- Acceptance of 2022's questions by comment count, and by whole minutes to the first
-- answer created in 2022.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT * FROM cur WHERE creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), fa AS (
  SELECT parent_id, min(creation_date) AS first_at FROM answers
  WHERE creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
  GROUP BY parent_id
), timed AS (
  SELECT s.accepted_answer_id,
    trunc((epoch_us(f.first_at) - epoch_us(s.creation_date)) / 60000000.0) AS minutes
  FROM scope s JOIN fa f ON s.id = f.parent_id
), u AS (
  SELECT '1. Comment Velocity' AS metric_type,
    CASE WHEN comment_count = 0 THEN '0. Silent (Direct Answer)'
         WHEN comment_count = 1 THEN '1. Friction (Needs Clarification)'
         ELSE '2. High Engagement (>1 Comments)' END AS metric_bucket, accepted_answer_id
  FROM scope
  UNION ALL
  SELECT '2. Answer Latency',
    CASE WHEN minutes < 15 THEN '1. Immediate (< 15 min)'
         WHEN minutes BETWEEN 15 AND 60 THEN '2. Golden Hour (1 hour)'
         WHEN minutes BETWEEN 61 AND 1440 THEN '3. Same Day (24 hours)'
         ELSE '4. Late (> 1 day)' END, accepted_answer_id
  FROM timed
)
SELECT metric_type, metric_bucket, CAST(count(*) AS BIGINT) AS volume,
  CAST((2 * 10000 * count(accepted_answer_id) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
    AS accepted_rate
FROM u GROUP BY 1, 2 ORDER BY metric_type, accepted_rate DESC, metric_bucket
