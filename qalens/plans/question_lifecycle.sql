-- Per current question: first answer, acceptance (the accepted answer's creation),
-- first edit (history types 4-6) and first closing (type 10), with whole minutes
-- from creation to each.
WITH cur AS (
    SELECT id, creation_date, accepted_answer_id FROM questions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
),
fa AS (
    SELECT parent_id AS id, min(creation_date) AS first_answer_date
    FROM answers WHERE parent_id IS NOT NULL AND id IS NOT NULL GROUP BY parent_id
),
acc AS (
    SELECT id AS accepted_answer_id, min(creation_date) AS accepted_date
    FROM answers WHERE parent_id IS NOT NULL AND id IS NOT NULL GROUP BY id
),
ev AS (
    SELECT post_id AS id,
           min(creation_date) FILTER (WHERE post_history_type_id IN (4, 5, 6)) AS first_edit_date,
           min(creation_date) FILTER (WHERE post_history_type_id = 10) AS first_closed_date
    FROM post_history WHERE post_id IS NOT NULL GROUP BY post_id
)
SELECT c.id AS question_id, c.creation_date, fa.first_answer_date, acc.accepted_date,
       ev.first_edit_date, ev.first_closed_date,
       trunc((epoch_us(fa.first_answer_date) - epoch_us(c.creation_date)) / 60000000.0)::BIGINT
           AS minutes_to_first_answer,
       trunc((epoch_us(acc.accepted_date) - epoch_us(c.creation_date)) / 60000000.0)::BIGINT
           AS minutes_to_acceptance,
       trunc((epoch_us(ev.first_edit_date) - epoch_us(c.creation_date)) / 60000000.0)::BIGINT
           AS minutes_to_first_edit,
       trunc((epoch_us(ev.first_closed_date) - epoch_us(c.creation_date)) / 60000000.0)::BIGINT
           AS minutes_to_close
FROM cur c
LEFT JOIN acc ON c.accepted_answer_id = acc.accepted_answer_id
LEFT JOIN fa ON c.id = fa.id
LEFT JOIN ev ON c.id = ev.id
