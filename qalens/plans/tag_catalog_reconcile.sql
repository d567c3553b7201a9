-- Catalogued tag counts against the current questions carrying each tag.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), t AS (SELECT DISTINCT id, unnest(string_split(tags, '|')) AS tag FROM cur WHERE tags IS NOT NULL),
actual AS (SELECT tag, count(*) AS n FROM t WHERE tag <> '' GROUP BY tag)
SELECT coalesce(c.tag_name, a.tag) AS tag_name, c.count AS catalog_count,
  CAST(coalesce(a.n, 0) AS BIGINT) AS actual_count, CAST(coalesce(a.n, 0) AS BIGINT) - c.count AS difference,
  CASE WHEN c.tag_name IS NULL THEN 'missing_from_catalog' WHEN coalesce(a.n, 0) = 0 THEN 'unused' ELSE 'listed' END AS status
FROM tag_catalog c FULL JOIN actual a ON c.tag_name = a.tag
