-- Per user: questions, answers, accepted answers, comments and badges by class.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), acc AS (SELECT DISTINCT accepted_answer_id AS id FROM cur WHERE accepted_answer_id IS NOT NULL),
a AS (SELECT id, any_value(owner_user_id) AS owner_user_id FROM answers WHERE id IS NOT NULL GROUP BY id),
u AS (SELECT id, any_value(display_name) AS display_name FROM users WHERE id IS NOT NULL GROUP BY id),
qn AS (SELECT owner_user_id, count(*) AS n FROM cur GROUP BY 1),
an AS (SELECT a.owner_user_id, count(*) AS n, count(acc.id) AS acc FROM a LEFT JOIN acc ON a.id = acc.id GROUP BY 1),
cn AS (SELECT user_id, count(DISTINCT id) AS n FROM comments GROUP BY 1),
bn AS (
  SELECT user_id, count(DISTINCT id) FILTER (WHERE class = 1) AS g,
    count(DISTINCT id) FILTER (WHERE class = 2) AS s, count(DISTINCT id) FILTER (WHERE class = 3) AS b
  FROM badges GROUP BY 1
)
SELECT u.id AS user_id, u.display_name,
  CAST(coalesce(qn.n, 0) AS BIGINT) AS questions, CAST(coalesce(an.n, 0) AS BIGINT) AS answers,
  CAST(coalesce(an.acc, 0) AS BIGINT) AS accepted_answers, CAST(coalesce(cn.n, 0) AS BIGINT) AS comments,
  CAST(coalesce(bn.g, 0) AS BIGINT) AS gold_badges, CAST(coalesce(bn.s, 0) AS BIGINT) AS silver_badges,
  CAST(coalesce(bn.b, 0) AS BIGINT) AS bronze_badges
FROM u LEFT JOIN qn ON u.id = qn.owner_user_id LEFT JOIN an ON u.id = an.owner_user_id
LEFT JOIN cn ON u.id = cn.user_id LEFT JOIN bn ON u.id = bn.user_id
