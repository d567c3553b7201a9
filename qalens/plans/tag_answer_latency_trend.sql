-- Per tag and UTC year of asking: answered questions and the smallest whole-minute
-- delay to the first answer reached by half and by nine tenths of them.
WITH cur AS (
  SELECT id, creation_date, tags FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), fa AS (
  SELECT parent_id, min(creation_date) AS first_at FROM answers
  WHERE parent_id IS NOT NULL GROUP BY parent_id
), timed AS (
  SELECT c.id, c.tags, year(c.creation_date AT TIME ZONE 'UTC') AS year,
         trunc((epoch_us(fa.first_at) - epoch_us(c.creation_date)) / 60000000.0)::BIGINT AS minutes
  FROM cur c JOIN fa ON c.id = fa.parent_id WHERE c.tags IS NOT NULL
), t AS (
  SELECT DISTINCT id, year, minutes, unnest(string_split(tags, '|')) AS tag FROM timed
), v AS (
  SELECT tag, year, minutes, count(*) AS c FROM t WHERE tag <> '' GROUP BY ALL
), r AS (
  SELECT *, sum(c) OVER (PARTITION BY tag, year ORDER BY minutes) AS cum,
         sum(c) OVER (PARTITION BY tag, year) AS n FROM v
)
SELECT tag, CAST(year AS BIGINT) AS year, CAST(n AS BIGINT) AS answered_questions,
       min(minutes) FILTER (WHERE cum >= ceil(0.5 * n)) AS median_minutes,
       min(minutes) FILTER (WHERE cum >= ceil(0.9 * n)) AS p90_minutes
FROM r GROUP BY tag, year, n
