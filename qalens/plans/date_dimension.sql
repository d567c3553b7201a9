-- Every UTC day from the first to the last question day.
WITH span AS (
  SELECT CAST(min(creation_date AT TIME ZONE 'UTC') AS DATE) AS a, CAST(max(creation_date AT TIME ZONE 'UTC') AS DATE) AS b FROM questions
), d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key, day, CAST(year(day) AS BIGINT) AS year,
  CAST(quarter(day) AS BIGINT) AS quarter, CAST(month(day) AS BIGINT) AS month,
  CAST(dayofweek(day) + 1 AS BIGINT) AS day_of_week, dayofweek(day) IN (0, 6) AS is_weekend
FROM d
