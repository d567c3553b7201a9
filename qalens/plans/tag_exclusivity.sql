-- Share of python and dbt questions of 2012-2022 that carry other tags too.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT id, tags FROM cur WHERE tags IS NOT NULL
    AND creation_date >= TIMESTAMPTZ '2012-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), t AS (
  SELECT DISTINCT id, tags, unnest(string_split(tags, '|')) AS tag FROM scope
)
SELECT tag, CAST(count(*) AS BIGINT) AS tagged_questions,
       CAST(count(*) FILTER (WHERE tags = tag) AS BIGINT) AS exclusive_questions,
       CAST((2 * 100 * 100 * (count(*) - count(*) FILTER (WHERE tags = tag)) + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS excluded_pct
FROM t WHERE tag IN ('python', 'dbt') GROUP BY tag
