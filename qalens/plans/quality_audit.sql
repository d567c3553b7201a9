-- Seven data-quality measures of the questions rows created in 2022, as delivered.
WITH scope AS (
  SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), m AS (
  SELECT count(*) AS n, count(tags) AS tagged, count(accepted_answer_id) AS acc,
    count(DISTINCT owner_user_id) AS owners,
    count(*) FILTER (WHERE accepted_answer_id IS NOT NULL AND answer_count = 0) AS logic,
    count(*) FILTER (WHERE score < 0) AS neg,
    max(creation_date) AS latest
  FROM scope
)
SELECT dimension, metric, value FROM (
  SELECT 'Volume' AS dimension, 'Total Rows' AS metric, CAST(n AS VARCHAR) AS value, 1 AS o FROM m
  UNION ALL SELECT 'Completeness', 'Tags Fill Rate',
    CAST(CAST(((2 * 10000 * tagged + n) // (2 * nullif(n, 0))) AS DECIMAL(20, 0)) / 100
         AS DECIMAL(20, 2))::VARCHAR, 2 FROM m
  UNION ALL SELECT 'Completeness', 'Accepted Rate',
    CAST(CAST(((2 * 10000 * acc + n) // (2 * nullif(n, 0))) AS DECIMAL(20, 0)) / 100
         AS DECIMAL(20, 2))::VARCHAR, 3 FROM m
  UNION ALL SELECT 'Uniqueness', 'User Cardinality', CAST(owners AS VARCHAR), 4 FROM m
  UNION ALL SELECT 'Integrity', 'Logic Violations', CAST(logic AS VARCHAR), 5 FROM m
  UNION ALL SELECT 'Validity', 'Negative Score',
    CAST(CAST(((2 * 10000 * neg + n) // (2 * nullif(n, 0))) AS DECIMAL(20, 0)) / 100
         AS DECIMAL(20, 2))::VARCHAR, 6 FROM m
  UNION ALL SELECT 'Timeliness', 'Data Cutoff',
    strftime(CAST(latest AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d'), 7 FROM m
) ORDER BY o
