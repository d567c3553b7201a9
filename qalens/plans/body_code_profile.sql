-- Share of posts with code blocks and mean body size per post type and year.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), posts AS (
  SELECT creation_date, body, 'question' AS post_type FROM cur
  UNION ALL SELECT any_value(creation_date), any_value(body), 'answer' FROM answers WHERE id IS NOT NULL GROUP BY id
)
SELECT post_type, CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year,
  CAST(count(*) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE contains(body, '<pre><code>')) AS BIGINT) AS with_code,
  CAST((2 * 100 * 100 * count(*) FILTER (WHERE contains(body, '<pre><code>')) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS code_pct,
  CAST((2 * 10 * sum(length(body)) + count(body)) // (2 * nullif(count(body), 0)) AS DOUBLE) / 10 AS avg_body_chars,
  CAST(count(*) FILTER (WHERE body IS NULL) AS BIGINT) AS null_bodies
FROM posts GROUP BY 1, 2
