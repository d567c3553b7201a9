-- The 25 words in most titles of each year, with their share of the year's questions.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), y AS (SELECT id, title, CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year FROM cur),
tot AS (SELECT year, count(*) AS n FROM y GROUP BY year),
w AS (SELECT DISTINCT id, year, unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS word FROM y WHERE title IS NOT NULL),
c AS (SELECT year, word, count(*) AS titles FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY titles DESC, word) AS rank FROM c)
SELECT r.year, CAST(rank AS BIGINT) AS rank, word, CAST(titles AS BIGINT) AS titles,
  CAST((2 * 100 * 100 * titles + tot.n) // (2 * tot.n) AS DOUBLE) / 100 AS share_pct
FROM r JOIN tot ON r.year = tot.year WHERE rank <= 25
