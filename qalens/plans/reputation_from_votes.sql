-- Reputation rebuilt from votes: start 1; answer up vote 10; question up vote 5 before
-- 2019-11-13 and 10 after; down vote -2; accepted answer 15 to its owner and 2 to the
-- asker unless they are one user; up-vote points capped at 200 per user and UTC day.
WITH q AS (
  SELECT id, owner_user_id FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT DISTINCT ON (id) id, owner_user_id, parent_id FROM answers WHERE id IS NOT NULL
), posts AS (
  SELECT id, owner_user_id, false AS is_answer, CAST(NULL AS BIGINT) AS asker FROM q
  UNION ALL
  SELECT a.id, a.owner_user_id, true, q.owner_user_id FROM a LEFT JOIN q ON a.parent_id = q.id
), v AS (
  SELECT post_id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day, vote_type_id
  FROM votes WHERE post_id IS NOT NULL AND vote_type_id IN (1, 2, 3)
), j AS (
  SELECT v.day, v.vote_type_id, p.*,
         (v.vote_type_id = 1 AND p.is_answer
          AND (p.asker IS NULL OR p.asker <> p.owner_user_id)) AS accepted
  FROM v JOIN posts p ON v.post_id = p.id
), gains AS (
  SELECT owner_user_id AS user_id, day,
         CASE WHEN vote_type_id = 2 THEN
           CASE WHEN is_answer THEN 10 WHEN day < DATE '2019-11-13' THEN 5 ELSE 10 END
         ELSE 0 END AS up,
         CASE WHEN vote_type_id = 3 THEN -2 WHEN accepted THEN 15 ELSE 0 END AS other
  FROM j
  UNION ALL
  SELECT asker, day, 0, 2 FROM j WHERE accepted AND asker IS NOT NULL
), daily AS (
  SELECT user_id, day, least(sum(up), 200) + sum(other) AS points
  FROM gains WHERE user_id IS NOT NULL GROUP BY user_id, day
), rebuilt AS (
  SELECT user_id, sum(points) AS points FROM daily GROUP BY user_id
), stored AS (
  SELECT DISTINCT ON (id) id AS user_id, reputation FROM users WHERE id IS NOT NULL
)
SELECT coalesce(s.user_id, r.user_id) AS user_id, s.reputation AS stored_reputation,
       CAST(greatest(1 + coalesce(r.points, 0), 1) AS BIGINT) AS rebuilt_reputation,
       s.reputation - CAST(greatest(1 + coalesce(r.points, 0), 1) AS BIGINT) AS difference
FROM stored s FULL JOIN rebuilt r ON s.user_id = r.user_id
