WITH known AS (SELECT DISTINCT message_id FROM msg_clean),
tagged AS (
  SELECT 'users' AS entity,
    CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' ELSE 'kept' END AS reason,
    CASE WHEN coalesce(handle, '') = '' AND coalesce(display_name, '') = '' THEN 'no_names' END AS warn
  FROM users
  UNION ALL SELECT 'chats', CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' ELSE 'kept' END,
    CASE WHEN coalesce(type, '') = '' THEN 'no_type' END FROM chats
  UNION ALL SELECT 'members',
    CASE WHEN chat_id IS NULL OR chat_id = 0 THEN 'missing_chat_id'
         WHEN user_id IS NULL OR user_id = 0 THEN 'missing_user_id' ELSE 'kept' END, NULL FROM members
  UNION ALL SELECT 'messages',
    CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' WHEN chat_id IS NULL OR chat_id = 0 THEN 'missing_chat_id'
         WHEN created_at IS NULL OR created_at = '' THEN 'missing_created_at' ELSE 'kept' END,
    CASE WHEN coalesce(body, '') = '' THEN 'no_body' END FROM messages
  UNION ALL SELECT 'reactions',
    CASE WHEN r.message_id IS NULL OR r.message_id = 0 THEN 'missing_message_id'
         WHEN r.user_id IS NULL OR r.user_id = 0 THEN 'missing_user_id'
         WHEN r.emoji IS NULL OR trim(r.emoji, (SELECT chars FROM ws)) = '' THEN 'empty_emoji'
         WHEN k.message_id IS NULL THEN 'unknown_message' ELSE 'kept' END, NULL
  FROM reactions r LEFT JOIN known k ON k.message_id = r.message_id
  UNION ALL SELECT 'bookings',
    CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' WHEN status IS NULL OR status = '' THEN 'missing_status'
         WHEN created_at IS NULL OR created_at = '' THEN 'missing_created_at' ELSE 'kept' END, NULL FROM bookings
  UNION ALL SELECT 'booking_events',
    CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' WHEN booking_id IS NULL OR booking_id = 0 THEN 'missing_booking_id'
         WHEN event_type IS NULL OR event_type = '' THEN 'missing_event_type' ELSE 'kept' END, NULL FROM booking_events
)
SELECT entity, CASE WHEN reason = 'kept' THEN 'kept' ELSE 'drop' END AS severity, reason, count(*) AS rows
FROM tagged GROUP BY 1, 2, 3
UNION ALL
SELECT entity, 'warn', warn, count(*) FROM tagged WHERE reason = 'kept' AND warn IS NOT NULL GROUP BY 1, 2, 3
