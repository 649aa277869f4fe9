WITH top AS (
  SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, message_id DESC) AS rn FROM fact_messages
)
SELECT t.chat_id, CAST(row_number() OVER (PARTITION BY t.chat_id ORDER BY t.created_at, t.message_id) AS INTEGER) AS position,
  t.message_id, t.sender_id, t.created_at,
  (SELECT count(*) FROM fact_reactions r WHERE r.message_id = t.message_id) AS reactions,
  coalesce(t.sender_id = 2, false) AS own
FROM top t WHERE rn <= 100
