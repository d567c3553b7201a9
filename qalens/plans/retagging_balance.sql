-- Tags chosen first, added, removed and left at the end, from tag revisions in time order.
WITH h AS (
  SELECT id, any_value(post_id) AS post, any_value(creation_date) AS c,
    list_filter(list_distinct(regexp_extract_all(any_value(text), '<([^>]*)>', 1)), lambda x: x <> '') AS tags
  FROM post_history WHERE post_history_type_id IN (3, 6) AND text IS NOT NULL GROUP BY id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY post ORDER BY c, id) AS n, count(*) OVER (PARTITION BY post) AS total FROM h
), t AS (
  SELECT post, n, total, unnest(tags) AS tag FROM r
), c AS (
  SELECT t.tag, t.n = 1 AS initial, t.n = t.total AS final,
    t.n > 1 AND NOT EXISTS (SELECT 1 FROM t b WHERE b.post = t.post AND b.n = t.n - 1 AND b.tag = t.tag) AS added,
    t.n < t.total AND NOT EXISTS (SELECT 1 FROM t a WHERE a.post = t.post AND a.n = t.n + 1 AND a.tag = t.tag) AS removed
  FROM t
)
SELECT tag, count(*) FILTER (initial) AS initial_posts, count(*) FILTER (added) AS added,
  count(*) FILTER (removed) AS removed, count(*) FILTER (final) AS final_posts
FROM c GROUP BY tag
