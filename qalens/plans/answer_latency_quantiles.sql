-- Median and 90th percentile whole minutes to the first answer per tag and year (30 answered at least).
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), fa AS (SELECT parent_id, min(creation_date) AS f FROM answers GROUP BY parent_id),
t AS (
  SELECT DISTINCT c.id, unnest(string_split(c.tags, '|')) AS tag,
    CAST(year(c.creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year,
    CAST(trunc((epoch_us(fa.f) - epoch_us(c.creation_date)) / 60000000.0) AS BIGINT) AS latency
  FROM cur c JOIN fa ON c.id = fa.parent_id WHERE c.tags IS NOT NULL
)
SELECT tag, year, CAST(count(*) AS BIGINT) AS answered, CAST(quantile_disc(latency, 0.5) AS BIGINT) AS p50_minutes,
  CAST(quantile_disc(latency, 0.9) AS BIGINT) AS p90_minutes
FROM t WHERE tag <> '' GROUP BY 1, 2 HAVING count(*) >= 30
