-- The current row (greatest last_activity_date) of every question id.
SELECT * FROM questions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
