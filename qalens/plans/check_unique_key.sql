-- Ids on two or more rows of a table, with the number of distinct whole rows among them.
WITH t AS (
  SELECT 'questions' AS table_name, id, count(*) AS n, count(DISTINCT questions) AS v FROM questions WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'answers', id, count(*), count(DISTINCT answers) FROM answers WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'post_history', id, count(*), count(DISTINCT post_history) FROM post_history WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'comments', id, count(*), count(DISTINCT comments) FROM comments WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'votes', id, count(*), count(DISTINCT votes) FROM votes WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'users', id, count(*), count(DISTINCT users) FROM users WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'badges', id, count(*), count(DISTINCT badges) FROM badges WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'post_links', id, count(*), count(DISTINCT post_links) FROM post_links WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'tag_catalog', id, count(*), count(DISTINCT tag_catalog) FROM tag_catalog WHERE id IS NOT NULL GROUP BY id
)
SELECT table_name, CAST(id AS BIGINT) AS id, CAST(n AS BIGINT) AS occurrences, CAST(v AS BIGINT) AS versions
FROM t WHERE n > 1
