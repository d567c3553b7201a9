-- Awards, holders and first and last award per badge name, class and tag flag.
SELECT name, class, tag_based, CAST(count(*) AS BIGINT) AS awards,
  CAST(count(DISTINCT user_id) AS BIGINT) AS holders, min(date) AS first_awarded, max(date) AS last_awarded
FROM badges GROUP BY 1, 2, 3
