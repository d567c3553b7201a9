-- Share of 2022's questions never edited (types 4, 5, 6) within 2022.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), scope AS (
  SELECT * FROM cur WHERE creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), edited AS (
  SELECT DISTINCT post_id FROM post_history WHERE post_history_type_id IN (4, 5, 6)
    AND creation_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), g AS (
  SELECT CASE WHEN e.post_id IS NULL THEN 'Original (Never Edited)' ELSE 'Curated (Edited > 0)' END
           AS status, count(*) AS n
  FROM scope s LEFT JOIN edited e ON s.id = e.post_id GROUP BY 1
)
SELECT status, CAST(n AS BIGINT) AS questions,
  CAST((2 * 100 * 100 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM g ORDER BY status
