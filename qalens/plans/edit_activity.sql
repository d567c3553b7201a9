-- History events per type and year, with distinct posts, editors and community share.
WITH h AS (
  SELECT id, any_value(post_history_type_id) AS t, any_value(creation_date) AS c,
    any_value(post_id) AS post_id, any_value(user_id) AS user_id
  FROM post_history WHERE id IS NOT NULL GROUP BY id
)
SELECT t AS post_history_type_id, CAST(year(c AT TIME ZONE 'UTC') AS BIGINT) AS year,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
  CAST(count(DISTINCT user_id) AS BIGINT) AS editors,
  CAST((2 * 100 * 100 * count(*) FILTER (WHERE user_id = -1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
    AS community_share_pct
FROM h GROUP BY 1, 2
