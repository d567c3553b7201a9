WITH cur AS (
    SELECT * FROM questions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), asked AS (
    SELECT year(creation_date) AS year, tags, accepted_answer_id IS NOT NULL AS good,
           row_number() OVER (PARTITION BY owner_user_id ORDER BY creation_date, id) = 1 AS newcomer
    FROM cur WHERE owner_user_id IS NOT NULL
), populations AS (
    SELECT 'all' AS population, * FROM asked
    UNION ALL SELECT tags, * FROM asked WHERE tags IN ('python', 'dbt')
), years AS (
    SELECT population, year, count(*) AS questions, count(*) FILTER (newcomer) AS newcomers,
           avg(good::INT) AS accepted_rate, avg(good::INT) FILTER (newcomer) AS rn, avg(good::INT) FILTER (NOT newcomer) AS ro
    FROM populations GROUP BY ALL
), pairs AS (
    SELECT *, newcomers / questions AS s, lag(newcomers / questions) OVER w AS s0, lag(accepted_rate) OVER w AS rate0,
           lag(rn) OVER w AS rn0, lag(ro) OVER w AS ro0
    FROM years WINDOW w AS (PARTITION BY population ORDER BY year)
), effects AS (
    SELECT population, year, questions, newcomers, accepted_rate, accepted_rate - rate0 AS rate_change,
           (s - s0) * (coalesce(rn, rn0, 0) + coalesce(rn0, rn, 0)) / 2
               + (s0 - s) * (coalesce(ro, ro0, 0) + coalesce(ro0, ro, 0)) / 2 AS mix_effect,
           CASE WHEN s0 IS NOT NULL THEN coalesce(rn - rn0, 0) * (s + s0) / 2 + coalesce(ro - ro0, 0) * (2 - s - s0) / 2 END AS group_effect
    FROM pairs
)
SELECT population, year, questions, newcomers, accepted_rate,
       CASE WHEN abs(rate_change) < 1e-12 THEN 0 ELSE rate_change END AS rate_change,
       CASE WHEN abs(mix_effect) < 1e-12 THEN 0 ELSE mix_effect END AS mix_effect,
       CASE WHEN abs(group_effect) < 1e-12 THEN 0 ELSE group_effect END AS group_effect
FROM effects
