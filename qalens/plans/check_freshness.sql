-- Lag of each table's newest row behind 2022-09-26 00:00 UTC, 48 hours allowed.
WITH t AS (
  SELECT 'questions' AS table_name, creation_date AS ts FROM questions
  UNION ALL SELECT 'answers', creation_date FROM answers
  UNION ALL SELECT 'post_history', creation_date FROM post_history
  UNION ALL SELECT 'comments', creation_date FROM comments
  UNION ALL SELECT 'votes', creation_date FROM votes
), g AS (
  SELECT table_name,
    max(ts) FILTER (WHERE ts <= TIMESTAMPTZ '2022-09-26 00:00:00+00') AS newest,
    count(*) FILTER (WHERE ts > TIMESTAMPTZ '2022-09-26 00:00:00+00') AS future_rows
  FROM t GROUP BY table_name
), l AS (
  SELECT table_name, newest, CAST(future_rows AS BIGINT) AS future_rows,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2022-09-26 00:00:00+00') - epoch_us(newest)) / 3600000000.0) AS BIGINT)
      AS lag_hours
  FROM g
)
SELECT table_name, newest, future_rows, lag_hours, coalesce(lag_hours <= 48, false) AS fresh FROM l
