WITH rc AS (SELECT r.seq, r.message_id, f.chat_id, r.user_id, trim(r.emoji, (SELECT chars FROM ws)) AS emoji,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at, t.state
  FROM reactions r
  JOIN (SELECT message_id, chat_id FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) WHERE rn = 1) f
    ON f.message_id = r.message_id
  LEFT JOIN times t ON t.tbl = 'reactions' AND t.col = 'created_at' AND t.seq = r.seq
  WHERE r.message_id IS NOT NULL AND r.message_id <> 0 AND r.user_id IS NOT NULL AND r.user_id <> 0
    AND r.emoji IS NOT NULL AND trim(r.emoji, (SELECT chars FROM ws)) <> ''),
um AS (SELECT l.message_id, f.chat_id, f.sender_id, l.body, l.message_length, l.created_at, l.edited_at, l.reply_to_id,
  l.created_day, l.created_hour
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq DESC) AS rn FROM msg_clean) l
JOIN (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) f
  ON f.message_id = l.message_id AND f.rn = 1
WHERE l.rn = 1),
second AS (SELECT chat_id FROM um GROUP BY chat_id ORDER BY count(*) DESC, chat_id LIMIT 1 OFFSET 1),
ranges AS (SELECT CAST(1 AS BIGINT) AS chat_id, 251 AS lo, 750 AS hi UNION ALL SELECT chat_id, 1, 250 FROM second),
ranked AS (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, message_id DESC) AS pos FROM um),
picked AS (SELECT r.chat_id, r.message_id FROM ranked r JOIN ranges g ON g.chat_id = r.chat_id AND r.pos BETWEEN g.lo AND g.hi)
SELECT g.chat_id,
  (SELECT count(*) FROM picked p WHERE p.chat_id = g.chat_id) AS messages_loaded,
  (SELECT count(*) FROM (SELECT DISTINCT rc.message_id, rc.user_id, rc.emoji FROM rc JOIN picked p ON p.message_id = rc.message_id
                         WHERE p.chat_id = g.chat_id)) AS reactions_loaded
FROM (SELECT DISTINCT chat_id FROM ranges) g
