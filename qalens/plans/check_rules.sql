-- Validity rules over questions and answers as delivered, with a verdict at 1 percent.
WITH q AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE accepted_answer_id IS NOT NULL AND answer_count = 0) AS awa,
    count(*) FILTER (WHERE answer_count < 0 OR comment_count < 0 OR view_count < 0 OR favorite_count < 0) AS neg,
    count(*) FILTER (WHERE last_activity_date < creation_date) AS act,
    count(*) FILTER (WHERE tags IS NULL OR tags = '') AS mt
  FROM questions
), a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE last_activity_date < creation_date) AS act FROM answers
), first_asked AS (
  SELECT id, min(creation_date) AS asked FROM questions WHERE id IS NOT NULL GROUP BY id
), ab AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE a.creation_date < f.asked) AS v
  FROM answers a JOIN first_asked f ON a.parent_id = f.id
), r AS (
  SELECT 'accepted_without_answers' AS rule, q.n AS checked, q.awa AS violations FROM q
  UNION ALL SELECT 'negative_counts', q.n, q.neg FROM q
  UNION ALL SELECT 'activity_before_creation', q.n + a.n, q.act + a.act FROM q, a
  UNION ALL SELECT 'answer_before_question', ab.n, ab.v FROM ab
  UNION ALL SELECT 'missing_tags', q.n, q.mt FROM q
), p AS (
  SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(violations AS BIGINT) AS violations,
    coalesce(CAST((2 * 10000 * 100 * violations + checked) // (2 * nullif(checked, 0)) AS DOUBLE) / 10000, 0.0)
      AS violation_pct
  FROM r
)
SELECT rule, checked, violations, violation_pct, violation_pct <= 1.0 AS passed FROM p
