-- Non-null references per relation, and those that name no parent row.
WITH post_ids AS (SELECT id FROM questions UNION SELECT id FROM answers),
rel AS (
  SELECT 'answers.parent_id' AS relation, parent_id AS v, parent_id IN (SELECT id FROM questions WHERE id IS NOT NULL) AS ok FROM answers WHERE parent_id IS NOT NULL
  UNION ALL SELECT 'questions.accepted_answer_id', accepted_answer_id, accepted_answer_id IN (SELECT id FROM answers WHERE id IS NOT NULL) FROM questions WHERE accepted_answer_id IS NOT NULL
  UNION ALL SELECT 'post_history.post_id', post_id, post_id IN (SELECT id FROM post_ids WHERE id IS NOT NULL) FROM post_history WHERE post_id IS NOT NULL
  UNION ALL SELECT 'comments.post_id', post_id, post_id IN (SELECT id FROM post_ids WHERE id IS NOT NULL) FROM comments WHERE post_id IS NOT NULL
  UNION ALL SELECT 'votes.post_id', post_id, post_id IN (SELECT id FROM post_ids WHERE id IS NOT NULL) FROM votes WHERE post_id IS NOT NULL
  UNION ALL SELECT 'post_links.post_id', post_id, post_id IN (SELECT id FROM post_ids WHERE id IS NOT NULL) FROM post_links WHERE post_id IS NOT NULL
  UNION ALL SELECT 'post_links.related_post_id', related_post_id, related_post_id IN (SELECT id FROM post_ids WHERE id IS NOT NULL) FROM post_links WHERE related_post_id IS NOT NULL
  UNION ALL SELECT 'questions.owner_user_id', owner_user_id, owner_user_id IN (SELECT id FROM users WHERE id IS NOT NULL) FROM questions WHERE owner_user_id IS NOT NULL
  UNION ALL SELECT 'answers.owner_user_id', owner_user_id, owner_user_id IN (SELECT id FROM users WHERE id IS NOT NULL) FROM answers WHERE owner_user_id IS NOT NULL
  UNION ALL SELECT 'comments.user_id', user_id, user_id IN (SELECT id FROM users WHERE id IS NOT NULL) FROM comments WHERE user_id IS NOT NULL
  UNION ALL SELECT 'badges.user_id', user_id, user_id IN (SELECT id FROM users WHERE id IS NOT NULL) FROM badges WHERE user_id IS NOT NULL
), names AS (
  SELECT * FROM (VALUES ('answers.parent_id'), ('questions.accepted_answer_id'), ('post_history.post_id'),
    ('comments.post_id'), ('votes.post_id'), ('post_links.post_id'), ('post_links.related_post_id'),
    ('questions.owner_user_id'), ('answers.owner_user_id'), ('comments.user_id'), ('badges.user_id')) AS t(relation)
)
SELECT n.relation, CAST(count(r.v) AS BIGINT) AS child_rows,
  CAST(count(r.v) FILTER (WHERE NOT r.ok) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT r.v) FILTER (WHERE NOT r.ok) AS BIGINT) AS orphan_values
FROM names n LEFT JOIN rel r ON n.relation = r.relation GROUP BY n.relation
