WITH rc AS (SELECT r.seq, r.message_id, f.chat_id, r.user_id, trim(r.emoji, (SELECT chars FROM ws)) AS emoji,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at, t.state
  FROM reactions r
  JOIN (SELECT message_id, chat_id FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) WHERE rn = 1) f
    ON f.message_id = r.message_id
  LEFT JOIN times t ON t.tbl = 'reactions' AND t.col = 'created_at' AND t.seq = r.seq
  WHERE r.message_id IS NOT NULL AND r.message_id <> 0 AND r.user_id IS NOT NULL AND r.user_id <> 0
    AND r.emoji IS NOT NULL AND trim(r.emoji, (SELECT chars FROM ws)) <> '')
SELECT 'users' AS entity, seq, created_at AS change_ts FROM u_clean WHERE created_at >= TIMESTAMP '2024-01-27 00:00:00'
UNION ALL SELECT 'chats', seq, created_at FROM c_clean WHERE created_at >= TIMESTAMP '2024-01-27 00:00:00'
UNION ALL SELECT 'members', seq, joined_at FROM mb_clean WHERE joined_at >= TIMESTAMP '2024-01-27 00:00:00'
UNION ALL SELECT 'messages', seq, greatest(created_at, coalesce(edited_at, created_at)) FROM msg_clean
  WHERE greatest(created_at, coalesce(edited_at, created_at)) >= TIMESTAMP '2024-01-27 00:00:00'
UNION ALL SELECT 'reactions', seq, created_at FROM rc WHERE created_at >= TIMESTAMP '2024-01-27 00:00:00'
