-- Up and down votes between voters and authors, their shares, and the votes that came back.
WITH posts AS (
  SELECT id, owner_user_id FROM (
    SELECT * FROM questions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1)
  UNION ALL
  SELECT id, any_value(owner_user_id) FROM answers WHERE id IS NOT NULL GROUP BY id
), pairs AS (
  SELECT c.user_id AS voter_id, p.owner_user_id AS author_id,
    count(*) FILTER (WHERE v.vote_type_id = 2) AS up_votes, count(*) FILTER (WHERE v.vote_type_id = 3) AS down_votes
  FROM votes v JOIN vote_casts c ON v.id = c.id JOIN posts p ON v.post_id = p.id
  WHERE v.vote_type_id IN (2, 3) AND c.user_id <> p.owner_user_id
  GROUP BY ALL
)
SELECT a.voter_id, a.author_id, a.up_votes, a.down_votes,
  (a.up_votes + a.down_votes) / sum(a.up_votes + a.down_votes) OVER (PARTITION BY a.voter_id) AS voter_share,
  (a.up_votes + a.down_votes) / sum(a.up_votes + a.down_votes) OVER (PARTITION BY a.author_id) AS author_share,
  coalesce(b.up_votes + b.down_votes, 0) AS returned_votes
FROM pairs a LEFT JOIN pairs b ON a.voter_id = b.author_id AND a.author_id = b.voter_id
