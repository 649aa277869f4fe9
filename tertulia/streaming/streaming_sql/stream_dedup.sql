SELECT seq, id, chat_id, body FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM messages WHERE id IS NOT NULL AND id <> 0)
WHERE rn = 1
