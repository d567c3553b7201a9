-- The 50 most frequent tag pieces over all delivered question rows, counted exactly.
WITH t AS (SELECT unnest(string_split(tags, '|')) AS tag FROM questions WHERE tags IS NOT NULL),
c AS (SELECT tag, count(*) AS n FROM t WHERE tag <> '' GROUP BY tag ORDER BY n DESC, tag LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS BIGINT) AS rank, tag, CAST(n AS BIGINT) AS estimated_count FROM c
