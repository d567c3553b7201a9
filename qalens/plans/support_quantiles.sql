-- Exact rank quantiles of group volume per tag piece and per tag string of 2022.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), s AS (
  SELECT * FROM cur WHERE tags IS NOT NULL AND creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), v AS (
  SELECT 'tag' AS grouping, count(*) AS v FROM (SELECT unnest(string_split(tags, '|')) AS t FROM s) GROUP BY t
  UNION ALL SELECT 'combination', count(*) FROM s GROUP BY tags
)
SELECT grouping, CAST(0.9 AS DOUBLE) AS probability, CAST(quantile_disc(v, 0.9) AS BIGINT) AS volume_quantile, CAST(count(*) AS BIGINT) AS groups FROM v GROUP BY grouping
UNION ALL SELECT grouping, 0.99, CAST(quantile_disc(v, 0.99) AS BIGINT), CAST(count(*) AS BIGINT) FROM v GROUP BY grouping
UNION ALL SELECT grouping, 0.995, CAST(quantile_disc(v, 0.995) AS BIGINT), CAST(count(*) AS BIGINT) FROM v GROUP BY grouping
