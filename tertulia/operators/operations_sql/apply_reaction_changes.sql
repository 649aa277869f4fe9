WITH c AS (
  SELECT ch.seq, ch.op,
    ch.message_id IN (SELECT message_id FROM fact_messages) AS known,
    EXISTS (SELECT 1 FROM fact_reactions r WHERE r.message_id = ch.message_id AND r.user_id = ch.user_id AND r.emoji = ch.emoji) AS initial,
    ch.message_id, ch.user_id, ch.emoji
  FROM reaction_changes ch
),
e AS (
  SELECT *, CASE WHEN op = 'add' AND coalesce(known, false) THEN true WHEN op = 'remove' THEN false END AS effect FROM c
),
b AS (
  SELECT *, coalesce(last_value(effect IGNORE NULLS) OVER (PARTITION BY message_id, user_id, emoji ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), initial) AS before FROM e
)
SELECT seq,
  CASE WHEN op = 'add' THEN (CASE WHEN NOT coalesce(known, false) THEN 'message_not_found' WHEN before THEN 'conflict' ELSE 'added' END)
       WHEN op = 'remove' THEN (CASE WHEN before THEN 'removed' ELSE 'not_found' END)
       ELSE 'invalid' END AS outcome,
  coalesce(effect, before) AS present_after
FROM b
