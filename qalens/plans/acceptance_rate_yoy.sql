-- Acceptance rate of single-tag python and dbt questions per year, 2012-01-01 to
-- 2022-12-31 00:00 inclusive, with relative change against the previous present year.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT * FROM cur WHERE tags IN ('python', 'dbt')
    AND creation_date >= TIMESTAMPTZ '2012-01-01 00:00:00+00'
    AND creation_date <= TIMESTAMPTZ '2022-12-31 00:00:00+00'
), m AS (
  SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year, tags AS tag_name,
         count(*) AS n, count(accepted_answer_id) AS acc
  FROM scope GROUP BY 1, 2
), r AS (
  SELECT year, tag_name, n, CAST((2 * 10000 * acc + n) // (2 * n) AS DOUBLE) / 10000 AS rate FROM m
), l AS (
  SELECT *, lag(rate) OVER (PARTITION BY tag_name ORDER BY year) AS prev FROM r
)
SELECT year, tag_name, CAST(n AS BIGINT) AS total_questions, rate AS accepted_rate,
       round(((rate - prev) / nullif(prev, 0) * 100)::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE
         AS rate_yoy_pct
FROM l ORDER BY tag_name, year
