-- Every tag on current questions with its catalogue entry, first use and question count.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), t AS (SELECT DISTINCT id, creation_date, unnest(string_split(tags, '|')) AS tag FROM cur WHERE tags IS NOT NULL),
u AS (SELECT tag, min(creation_date) AS first_used, count(*) AS n FROM t WHERE tag <> '' GROUP BY tag)
SELECT u.tag, c.id AS catalog_id, coalesce(c.wiki_post_id IS NOT NULL AND c.tag_name IS NOT NULL, false) AS has_wiki,
  u.first_used, CAST(u.n AS BIGINT) AS questions
FROM u LEFT JOIN tag_catalog c ON u.tag = c.tag_name
