-- Every tag name tried on every question's title and body.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), q AS (
  SELECT id, lower(title) AS title, lower(regexp_replace(body, '<[^>]*>', ' ', 'g')) AS body,
    list_transform(string_split(coalesce(tags, ''), '|'), lambda t: lower(trim(t))) AS carried
  FROM cur
), names AS (
  SELECT DISTINCT lower(trim(tag_name)) AS tag FROM tag_catalog WHERE regexp_matches(tag_name, '[\p{L}\p{Nd}]')
), m AS (
  SELECT id, tag,
    coalesce(contains(title, tag) AND regexp_matches(title, '(^|[^\p{L}\p{Nd}])' || regexp_escape(tag) || '($|[^\p{L}\p{Nd}])'), false) AS in_title,
    coalesce(contains(body, tag) AND regexp_matches(body, '(^|[^\p{L}\p{Nd}])' || regexp_escape(tag) || '($|[^\p{L}\p{Nd}])'), false) AS in_body
  FROM q, names WHERE (contains(title, tag) OR contains(body, tag)) AND NOT list_contains(carried, tag)
)
SELECT id AS question_id, tag, in_title, in_body FROM m WHERE in_title OR in_body
