-- Current questions whose stored answer or comment count differs from the rows present.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (SELECT parent_id, count(DISTINCT id) AS n FROM answers GROUP BY parent_id),
c AS (SELECT post_id, count(DISTINCT id) AS n FROM comments GROUP BY post_id)
SELECT q.id AS question_id, q.answer_count AS stored_answers,
  CAST(coalesce(a.n, 0) AS BIGINT) AS actual_answers, q.comment_count AS stored_comments,
  CAST(coalesce(c.n, 0) AS BIGINT) AS actual_comments
FROM cur q LEFT JOIN a ON q.id = a.parent_id LEFT JOIN c ON q.id = c.post_id
WHERE q.answer_count IS DISTINCT FROM coalesce(a.n, 0) OR q.comment_count IS DISTINCT FROM coalesce(c.n, 0)
