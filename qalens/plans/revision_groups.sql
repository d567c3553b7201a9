-- History rows made together, one record per post and revision guid.
WITH h AS (
  SELECT id, any_value(post_id) AS post_id, any_value(revision_guid) AS revision_guid,
    any_value(post_history_type_id) AS t, any_value(creation_date) AS c, any_value(user_id) AS user_id
  FROM post_history WHERE id IS NOT NULL GROUP BY id
)
SELECT post_id, revision_guid, list_sort(list_distinct(list(t))) AS types, min(c) AS changed_at,
  arg_min(user_id, (epoch_us(c), id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
  CAST(count(*) AS BIGINT) AS rows
FROM h GROUP BY 1, 2
