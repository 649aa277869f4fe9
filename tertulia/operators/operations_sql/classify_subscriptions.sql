WITH req AS (
  SELECT connection_id, chat_id, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY ts) AS rn
    FROM (SELECT DISTINCT * FROM connection_events WHERE status = 'connected')) WHERE rn = 1
)
SELECT r.connection_id, r.chat_id, r.user_id,
  CASE WHEN r.chat_id NOT IN (SELECT chat_id FROM dim_chats) THEN 'rejected'
       WHEN r.user_id IS NULL OR r.user_id = 0 THEN 'anonymous'
       WHEN EXISTS (SELECT 1 FROM bridge_chat_members b WHERE b.chat_id = r.chat_id AND b.user_id = r.user_id) THEN 'member'
       ELSE 'non_member' END AS access
FROM req r
