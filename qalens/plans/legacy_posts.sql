-- Current questions and distinct answers under the columns of the table of all posts.
WITH q AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT * FROM answers WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT id, title, body, accepted_answer_id, answer_count, comment_count, community_owned_date, creation_date,
  favorite_count, last_activity_date, last_edit_date, last_editor_display_name, last_editor_user_id,
  owner_display_name, owner_user_id, try_cast(parent_id AS BIGINT) AS parent_id, post_type_id, score, tags, view_count
FROM q
UNION ALL
SELECT id, title, body, try_cast(accepted_answer_id AS BIGINT), try_cast(answer_count AS BIGINT), comment_count,
  community_owned_date, creation_date, try_cast(favorite_count AS BIGINT), last_activity_date, last_edit_date,
  last_editor_display_name, last_editor_user_id, owner_display_name, owner_user_id, parent_id, post_type_id, score,
  tags, try_cast(view_count AS BIGINT)
FROM a
