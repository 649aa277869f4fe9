WITH rc AS (SELECT r.seq, r.message_id, f.chat_id, r.user_id, trim(r.emoji, (SELECT chars FROM ws)) AS emoji,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at, t.state
  FROM reactions r
  JOIN (SELECT message_id, chat_id FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) WHERE rn = 1) f
    ON f.message_id = r.message_id
  LEFT JOIN times t ON t.tbl = 'reactions' AND t.col = 'created_at' AND t.seq = r.seq
  WHERE r.message_id IS NOT NULL AND r.message_id <> 0 AND r.user_id IS NOT NULL AND r.user_id <> 0
    AND r.emoji IS NOT NULL AND trim(r.emoji, (SELECT chars FROM ws)) <> ''),
sel AS (
  SELECT 'users' AS key, u.created_at AS ts, t.state FROM u_clean u
    LEFT JOIN times t ON t.tbl = 'users' AND t.col = 'created_at' AND t.seq = u.seq
  UNION ALL SELECT 'chats', c.created_at, t.state FROM c_clean c
    LEFT JOIN times t ON t.tbl = 'chats' AND t.col = 'created_at' AND t.seq = c.seq
  UNION ALL SELECT 'members', m.joined_at, t.state FROM mb_clean m
    LEFT JOIN times t ON t.tbl = 'members' AND t.col = 'joined_at' AND t.seq = m.seq
  UNION ALL SELECT 'messages', greatest(m.created_at, coalesce(m.edited_at, m.created_at)), t.state FROM msg_clean m
    LEFT JOIN times t ON t.tbl = 'messages' AND t.col = 'created_at' AND t.seq = m.seq
  UNION ALL SELECT 'reactions', created_at, state FROM rc
),
cand AS (
  SELECT key, max(ts) AS v FROM sel
  WHERE ts >= TIMESTAMP '2024-01-27 00:00:00' AND NOT (ts = TIMESTAMP '2024-02-03 12:00:00' AND coalesce(state, '') <> 'ok')
  GROUP BY key
),
old AS (SELECT 'users' AS key, TIMESTAMP '2024-01-30 00:00:00' AS v)
SELECT key, greatest(old.v, cand.v) AS value, TIMESTAMP '2024-02-03 12:00:00' AS updated_at
FROM cand FULL OUTER JOIN old USING (key) WHERE coalesce(old.v, cand.v) IS NOT NULL
