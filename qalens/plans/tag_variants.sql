-- Tag spellings of current questions that differ only by case or surrounding white space.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), p AS (SELECT unnest(string_split(tags, '|')) AS raw FROM cur WHERE tags IS NOT NULL),
g AS (SELECT raw, count(*) AS n FROM p GROUP BY raw)
SELECT lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS normal_tag, list_sort(list(raw)) AS variants,
  CAST(sum(n) AS BIGINT) AS occurrences
FROM g GROUP BY 1 HAVING count(*) >= 2
