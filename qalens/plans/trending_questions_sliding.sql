-- Top 10 questions by up votes in every seven-day window sliding by one UTC day.
WITH q AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
daily AS (
  SELECT v.post_id, date_trunc('day', v.creation_date AT TIME ZONE 'UTC') AS day, count(*) AS n
  FROM votes v WHERE v.vote_type_id = 2 AND v.post_id IN (SELECT id FROM q) GROUP BY 1, 2
), spread AS (
  SELECT post_id, n, day - INTERVAL (k) DAY AS window_start FROM daily, range(0, 7) AS r(k)
), per AS (SELECT window_start, post_id, sum(n) AS up_votes FROM spread GROUP BY 1, 2)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(rank AS BIGINT) AS rank, post_id,
  CAST(up_votes AS BIGINT) AS up_votes
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY up_votes DESC, post_id) AS rank FROM per)
WHERE rank <= 10
