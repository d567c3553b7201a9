-- Share of each tag's questions ever closed, per year, for tag-years with at least 50 questions.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), qt AS (
  SELECT DISTINCT id, creation_date, unnest(string_split(tags, '|')) AS tag FROM cur WHERE tags IS NOT NULL
), closed AS (SELECT DISTINCT post_id FROM post_history WHERE post_history_type_id = 10),
g AS (
  SELECT tag, CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year, count(*) AS n,
    count(c.post_id) AS closed
  FROM qt LEFT JOIN closed c ON qt.id = c.post_id WHERE tag <> '' GROUP BY 1, 2
)
SELECT tag, year, CAST(n AS BIGINT) AS questions, CAST(closed AS BIGINT) AS closed,
  CAST((2 * 100 * 100 * closed + n) // (2 * n) AS DOUBLE) / 100 AS closed_pct
FROM g WHERE n >= 50
