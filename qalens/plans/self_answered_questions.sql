-- Questions answered by their own asker per year, and how often that answer was accepted.
WITH cur AS (
  SELECT * FROM questions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(owner_user_id) AS owner_user_id
  FROM answers WHERE id IS NOT NULL GROUP BY id
), own AS (
  SELECT q.id, bool_or(a.id = q.accepted_answer_id) AS own_accepted
  FROM cur q JOIN a ON a.parent_id = q.id AND a.owner_user_id = q.owner_user_id GROUP BY q.id
), j AS (
  SELECT q.creation_date, o.id IS NOT NULL AS self, coalesce(o.own_accepted, false) AS self_acc
  FROM cur q LEFT JOIN own o ON q.id = o.id WHERE q.owner_user_id IS NOT NULL
)
SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS year,
  CAST(count(*) AS BIGINT) AS questions, CAST(count(*) FILTER (WHERE self) AS BIGINT) AS self_answered,
  CAST(count(*) FILTER (WHERE self_acc) AS BIGINT) AS self_accepted,
  CAST((2 * 100 * 100 * count(*) FILTER (WHERE self) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
    AS self_answered_pct
FROM j GROUP BY 1 ORDER BY 1
