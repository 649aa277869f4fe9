WITH all_first AS (
  SELECT message_id, chat_id FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) WHERE rn = 1
)
SELECT r.seq, r.message_id, f.chat_id, r.user_id, trim(r.emoji, (SELECT chars FROM ws)) AS emoji,
  coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at,
  coalesce(t.wall_day, DATE '2024-02-03') AS created_day,
  coalesce(t.wall_hour, 12) AS created_hour
FROM reactions r
JOIN all_first f ON f.message_id = r.message_id
LEFT JOIN times t ON t.tbl = 'reactions' AND t.col = 'created_at' AND t.seq = r.seq
WHERE r.message_id IS NOT NULL AND r.message_id <> 0 AND r.user_id IS NOT NULL AND r.user_id <> 0
  AND r.emoji IS NOT NULL AND trim(r.emoji, (SELECT chars FROM ws)) <> ''
