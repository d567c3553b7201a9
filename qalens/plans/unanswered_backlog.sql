-- Questions without an answer before 2022-09-26, by tag and age band, with lower-median views.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), open AS (
  SELECT * FROM cur q WHERE creation_date < TIMESTAMPTZ '2022-09-26 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.parent_id = q.id
                    AND a.creation_date < TIMESTAMPTZ '2022-09-26 00:00:00+00')
), t AS (
  SELECT id, view_count,
    floor((epoch_us(TIMESTAMPTZ '2022-09-26 00:00:00+00') - epoch_us(creation_date)) / 86400000000.0) AS days,
    list_distinct(list_filter(string_split(coalesce(tags, ''), '|'), lambda x: x <> '')) AS ts
  FROM open
), e AS (
  SELECT unnest(CASE WHEN len(ts) > 0 THEN ts ELSE [''] END) AS tag, view_count,
    CASE WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30' WHEN days <= 365 THEN '31-365' ELSE '>365' END AS age_band
  FROM t
)
SELECT tag, age_band, CAST(count(*) AS BIGINT) AS questions, CAST(quantile_disc(view_count, 0.5) AS BIGINT) AS median_views
FROM e GROUP BY 1, 2
