-- Comments per post and lower-median minutes to the first comment, per post type and year.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), posts AS (
  SELECT id, creation_date, 'question' AS post_type FROM cur
  UNION ALL SELECT id, any_value(creation_date), 'answer' FROM answers WHERE id IS NOT NULL GROUP BY id
), c AS (
  SELECT post_id, count(*) AS n, min(creation_date) AS first_at FROM (
    SELECT id, any_value(post_id) AS post_id, any_value(creation_date) AS creation_date
    FROM comments WHERE id IS NOT NULL GROUP BY id) GROUP BY post_id
), j AS (
  SELECT p.post_type, CAST(year(p.creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year, c.n,
    CAST(trunc((epoch_us(c.first_at) - epoch_us(p.creation_date)) / 60000000.0) AS BIGINT) AS m
  FROM posts p LEFT JOIN c ON p.id = c.post_id
)
SELECT post_type, year, CAST(count(*) AS BIGINT) AS posts, CAST(count(n) AS BIGINT) AS commented,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS comments,
  CAST(quantile_disc(m, 0.5) AS BIGINT) AS median_first_comment_minutes
FROM j GROUP BY 1, 2
