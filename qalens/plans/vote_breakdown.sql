-- Votes per type and UTC month, with the most-voted post and its share.
WITH per AS (
  SELECT vote_type_id, CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
    post_id, count(*) AS n
  FROM votes GROUP BY 1, 2, 3
), g AS (
  SELECT vote_type_id, month, sum(n) AS votes, count(post_id) AS posts,
    arg_max(post_id, n * 1e12 - post_id) AS top_post_id, max(n) AS top_n
  FROM per GROUP BY 1, 2
)
SELECT vote_type_id, month, CAST(votes AS BIGINT) AS votes, CAST(posts AS BIGINT) AS posts, top_post_id,
  CAST((2 * 100 * 100 * top_n + votes) // (2 * votes) AS DOUBLE) / 100 AS top_post_share_pct
FROM g
