-- One row per current question and non-empty tag piece, with its 1-based position.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), p AS (
  SELECT id, unnest(string_split(tags, '|')) AS tag, unnest(range(1, len(string_split(tags, '|')) + 1)) AS position
  FROM cur WHERE tags IS NOT NULL
), f AS (SELECT id, min(position) AS first_pos FROM p WHERE tag <> '' GROUP BY id)
SELECT p.id AS question_id, CAST(p.position AS BIGINT) AS position, p.tag, p.position = f.first_pos AS is_first
FROM p JOIN f ON p.id = f.id WHERE p.tag <> ''
