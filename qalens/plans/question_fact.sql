-- Question fact rows: measures with date and tag-string keys.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
)
SELECT id AS question_id, CAST(strftime(creation_date AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) AS date_key,
  owner_user_id, tags, CAST(len(string_split(tags, '|')) AS BIGINT) AS tag_count, answer_count, comment_count,
  score, view_count, accepted_answer_id IS NOT NULL AS is_accepted, CAST(length(body) AS BIGINT) AS body_chars
FROM cur
