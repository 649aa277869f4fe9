WITH ev AS (SELECT DISTINCT * FROM connection_events),
latest AS (SELECT connection_id, max(ts) AS ts FROM ev GROUP BY 1),
st AS (
  SELECT e.connection_id, bool_and(e.status = 'connected') AS open, max(e.chat_id) AS chat_id, max(e.user_id) AS user_id
  FROM ev e JOIN latest l ON l.connection_id = e.connection_id AND l.ts = e.ts GROUP BY 1
)
SELECT 'chat' AS kind, chat_id AS id, count(*) AS active FROM st WHERE open GROUP BY chat_id
UNION ALL SELECT 'user', user_id, count(*) FROM st WHERE open AND user_id IS NOT NULL GROUP BY user_id
