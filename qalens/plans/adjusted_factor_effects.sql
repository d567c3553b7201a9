-- Acceptance with and without each quality, plain and within strata of year and the other qualities.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), first AS (
  SELECT parent_id, min(creation_date) AS at FROM answers GROUP BY parent_id
), q AS (
  SELECT year(c.creation_date) AS y, c.accepted_answer_id IS NOT NULL AS yes, f.at IS NOT NULL AS answered,
    EXISTS (SELECT 1 FROM post_history h WHERE h.post_id = c.id AND h.post_history_type_id IN (4, 5, 6)
            AND year(h.creation_date) = year(c.creation_date)) AS edited,
    coalesce(length(c.body) BETWEEN 500 AND 1500, false) AS medium_body,
    dayofweek(c.creation_date) IN (0, 6) AS weekend,
    coalesce(c.score > 0, true) AS positive_score,
    coalesce(epoch_us(f.at) - epoch_us(c.creation_date) < 15 * 60000000, false) AS fast_answer
  FROM cur c LEFT JOIN first f ON f.parent_id = c.id
), u AS (
  SELECT 'edited' AS factor, edited AS has, yes, (y, medium_body, weekend, positive_score, fast_answer)::VARCHAR AS stratum FROM q
  UNION ALL SELECT 'medium_body', medium_body, yes, (y, edited, weekend, positive_score, fast_answer)::VARCHAR FROM q
  UNION ALL SELECT 'weekend', weekend, yes, (y, edited, medium_body, positive_score, fast_answer)::VARCHAR FROM q
  UNION ALL SELECT 'positive_score', positive_score, yes, (y, edited, medium_body, weekend, fast_answer)::VARCHAR FROM q
  UNION ALL SELECT 'fast_answer', fast_answer, yes, (y, edited, medium_body, weekend, positive_score)::VARCHAR FROM q WHERE answered
), s AS (
  SELECT factor, stratum, count(*) FILTER (has) AS a, count(*) FILTER (NOT has) AS b,
    avg(yes::INT) FILTER (has) - avg(yes::INT) FILTER (NOT has) AS d
  FROM u GROUP BY ALL
), adjusted AS (
  SELECT factor, sum(a * b / (a + b) * d) / sum(a * b / (a + b)) AS adjusted_difference
  FROM s WHERE a > 0 AND b > 0 GROUP BY factor
)
SELECT u.factor, count(*) FILTER (has) AS with_factor, count(*) FILTER (NOT has) AS without_factor,
  avg(yes::INT) FILTER (has) - avg(yes::INT) FILTER (NOT has) AS raw_difference,
  any_value(adjusted_difference) AS adjusted_difference
FROM u LEFT JOIN adjusted USING (factor) GROUP BY u.factor
