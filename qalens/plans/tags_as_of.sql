-- Each post's tags as of 2020-01-01 00:00 UTC from its tag revisions (types 3 and 6).
WITH h AS (
  SELECT id, any_value(post_id) AS post_id, any_value(post_history_type_id) AS t,
    any_value(creation_date) AS c, any_value(text) AS text
  FROM post_history WHERE id IS NOT NULL GROUP BY id
), r AS (
  SELECT * FROM h WHERE t IN (3, 6) AND c <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
), last AS (
  SELECT post_id, arg_max(text, (epoch_us(c), id)) AS text, max(c) AS last_changed, count(*) AS revisions,
    bool_or(true) AS any_row
  FROM r GROUP BY post_id
), l2 AS (
  SELECT r.post_id, r.text, r.c FROM r
  QUALIFY row_number() OVER (PARTITION BY r.post_id ORDER BY r.c DESC, r.id DESC) = 1
)
SELECT l2.post_id,
  CASE WHEN l2.text IS NULL THEN NULL
       ELSE array_to_string(regexp_extract_all(l2.text, '<([^>]*)>', 1), '|') END AS tags_as_of,
  CAST(last.revisions AS BIGINT) AS revisions, l2.c AS last_changed
FROM l2 JOIN last ON l2.post_id = last.post_id
