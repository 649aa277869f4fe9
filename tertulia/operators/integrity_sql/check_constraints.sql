-- Constraint checks over the upserted tables, without parent filtering.
WITH um AS (
SELECT l.message_id, f.chat_id, f.sender_id, l.body, l.message_length, l.created_at, l.edited_at, l.reply_to_id,
  l.created_day, l.created_hour
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq DESC) AS rn FROM msg_clean) l
JOIN (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) f
  ON f.message_id = l.message_id AND f.rn = 1
WHERE l.rn = 1
),
all_first AS (
  SELECT message_id, chat_id FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) WHERE rn = 1
),
rc AS (
  SELECT r.seq, r.message_id, f.chat_id, r.user_id, trim(r.emoji, (SELECT chars FROM ws)) AS emoji,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at,
    coalesce(t.wall_day, DATE '2024-02-03') AS created_day,
    coalesce(t.wall_hour, 12) AS created_hour
  FROM reactions r
  JOIN all_first f ON f.message_id = r.message_id
  LEFT JOIN times t ON t.tbl = 'reactions' AND t.col = 'created_at' AND t.seq = r.seq
  WHERE r.message_id IS NOT NULL AND r.message_id <> 0 AND r.user_id IS NOT NULL AND r.user_id <> 0
    AND r.emoji IS NOT NULL AND trim(r.emoji, (SELECT chars FROM ws)) <> ''
),
ur AS (
SELECT l.message_id, l.user_id, l.emoji, f.chat_id, l.created_at, l.created_day, l.created_hour
FROM (SELECT *, row_number() OVER (PARTITION BY message_id, user_id, emoji ORDER BY seq DESC) AS rn FROM rc) l
JOIN (SELECT *, row_number() OVER (PARTITION BY message_id, user_id, emoji ORDER BY seq) AS rn FROM rc) f
  ON f.message_id = l.message_id AND f.user_id = l.user_id AND f.emoji = l.emoji AND f.rn = 1
WHERE l.rn = 1
),
u_dim_users AS (SELECT * FROM dim_users),
u_dim_chats AS (SELECT * FROM dim_chats),
u_bridge_chat_members AS (SELECT * FROM (SELECT chat_id, user_id, role, joined_at FROM (SELECT *, row_number() OVER (PARTITION BY chat_id, user_id ORDER BY seq DESC) AS rn FROM mb_clean) WHERE rn = 1)),
u_fact_messages AS (SELECT * FROM um),
u_fact_reactions AS (SELECT * FROM ur),
u_fact_bookings AS (SELECT * FROM b_merged),
u_fact_booking_events AS (SELECT * FROM e_merged)
SELECT 'dim_users' AS "table", 'not_null_user_id' AS "constraint", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM u_dim_users
UNION ALL SELECT 'dim_users' AS "table", 'not_null_handle' AS "constraint", count(*) FILTER (WHERE handle IS NULL) AS violations FROM u_dim_users
UNION ALL SELECT 'dim_users' AS "table", 'not_null_display_name' AS "constraint", count(*) FILTER (WHERE display_name IS NULL) AS violations FROM u_dim_users
UNION ALL SELECT 'dim_users' AS "table", 'not_null_created_at' AS "constraint", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM u_dim_users
UNION ALL SELECT 'dim_users', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT user_id, count(*) AS n FROM u_dim_users GROUP BY user_id)
UNION ALL SELECT 'dim_chats' AS "table", 'not_null_chat_id' AS "constraint", count(*) FILTER (WHERE chat_id IS NULL) AS violations FROM u_dim_chats
UNION ALL SELECT 'dim_chats' AS "table", 'not_null_type' AS "constraint", count(*) FILTER (WHERE type IS NULL) AS violations FROM u_dim_chats
UNION ALL SELECT 'dim_chats' AS "table", 'not_null_created_at' AS "constraint", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM u_dim_chats
UNION ALL SELECT 'dim_chats', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT chat_id, count(*) AS n FROM u_dim_chats GROUP BY chat_id)
UNION ALL SELECT 'bridge_chat_members' AS "table", 'not_null_chat_id' AS "constraint", count(*) FILTER (WHERE chat_id IS NULL) AS violations FROM u_bridge_chat_members
UNION ALL SELECT 'bridge_chat_members' AS "table", 'not_null_user_id' AS "constraint", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM u_bridge_chat_members
UNION ALL SELECT 'bridge_chat_members' AS "table", 'not_null_role' AS "constraint", count(*) FILTER (WHERE role IS NULL) AS violations FROM u_bridge_chat_members
UNION ALL SELECT 'bridge_chat_members' AS "table", 'not_null_joined_at' AS "constraint", count(*) FILTER (WHERE joined_at IS NULL) AS violations FROM u_bridge_chat_members
UNION ALL SELECT 'bridge_chat_members', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT chat_id, user_id, count(*) AS n FROM u_bridge_chat_members GROUP BY chat_id, user_id)
UNION ALL SELECT 'bridge_chat_members', 'fk_chat_id', count(*) FROM u_bridge_chat_members WHERE chat_id IS NOT NULL AND chat_id NOT IN (SELECT chat_id FROM u_dim_chats WHERE chat_id IS NOT NULL)
UNION ALL SELECT 'bridge_chat_members', 'fk_user_id', count(*) FROM u_bridge_chat_members WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u_dim_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_message_id' AS "constraint", count(*) FILTER (WHERE message_id IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_chat_id' AS "constraint", count(*) FILTER (WHERE chat_id IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_body' AS "constraint", count(*) FILTER (WHERE body IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_message_length' AS "constraint", count(*) FILTER (WHERE message_length IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_created_at' AS "constraint", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_created_day' AS "constraint", count(*) FILTER (WHERE created_day IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages' AS "table", 'not_null_created_hour' AS "constraint", count(*) FILTER (WHERE created_hour IS NULL) AS violations FROM u_fact_messages
UNION ALL SELECT 'fact_messages', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT message_id, count(*) AS n FROM u_fact_messages GROUP BY message_id)
UNION ALL SELECT 'fact_messages', 'fk_chat_id', count(*) FROM u_fact_messages WHERE chat_id IS NOT NULL AND chat_id NOT IN (SELECT chat_id FROM u_dim_chats WHERE chat_id IS NOT NULL)
UNION ALL SELECT 'fact_messages', 'fk_sender_id', count(*) FROM u_fact_messages WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT user_id FROM u_dim_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_message_id' AS "constraint", count(*) FILTER (WHERE message_id IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_user_id' AS "constraint", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_emoji' AS "constraint", count(*) FILTER (WHERE emoji IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_chat_id' AS "constraint", count(*) FILTER (WHERE chat_id IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_created_at' AS "constraint", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_created_day' AS "constraint", count(*) FILTER (WHERE created_day IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions' AS "table", 'not_null_created_hour' AS "constraint", count(*) FILTER (WHERE created_hour IS NULL) AS violations FROM u_fact_reactions
UNION ALL SELECT 'fact_reactions', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT message_id, user_id, emoji, count(*) AS n FROM u_fact_reactions GROUP BY message_id, user_id, emoji)
UNION ALL SELECT 'fact_reactions', 'fk_message_id', count(*) FROM u_fact_reactions WHERE message_id IS NOT NULL AND message_id NOT IN (SELECT message_id FROM u_fact_messages WHERE message_id IS NOT NULL)
UNION ALL SELECT 'fact_reactions', 'fk_chat_id', count(*) FROM u_fact_reactions WHERE chat_id IS NOT NULL AND chat_id NOT IN (SELECT chat_id FROM u_dim_chats WHERE chat_id IS NOT NULL)
UNION ALL SELECT 'fact_reactions', 'fk_user_id', count(*) FROM u_fact_reactions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u_dim_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_booking_id' AS "constraint", count(*) FILTER (WHERE booking_id IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_chat_id' AS "constraint", count(*) FILTER (WHERE chat_id IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_user_id' AS "constraint", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_status' AS "constraint", count(*) FILTER (WHERE status IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_created_at' AS "constraint", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_created_day' AS "constraint", count(*) FILTER (WHERE created_day IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings' AS "table", 'not_null_created_hour' AS "constraint", count(*) FILTER (WHERE created_hour IS NULL) AS violations FROM u_fact_bookings
UNION ALL SELECT 'fact_bookings', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT booking_id, count(*) AS n FROM u_fact_bookings GROUP BY booking_id)
UNION ALL SELECT 'fact_bookings', 'fk_chat_id', count(*) FROM u_fact_bookings WHERE chat_id IS NOT NULL AND chat_id NOT IN (SELECT chat_id FROM u_dim_chats WHERE chat_id IS NOT NULL)
UNION ALL SELECT 'fact_bookings', 'fk_user_id', count(*) FROM u_fact_bookings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u_dim_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'fact_bookings', 'fk_message_id', count(*) FROM u_fact_bookings WHERE message_id IS NOT NULL AND message_id NOT IN (SELECT message_id FROM u_fact_messages WHERE message_id IS NOT NULL)
UNION ALL SELECT 'fact_booking_events' AS "table", 'not_null_event_id' AS "constraint", count(*) FILTER (WHERE event_id IS NULL) AS violations FROM u_fact_booking_events
UNION ALL SELECT 'fact_booking_events' AS "table", 'not_null_booking_id' AS "constraint", count(*) FILTER (WHERE booking_id IS NULL) AS violations FROM u_fact_booking_events
UNION ALL SELECT 'fact_booking_events' AS "table", 'not_null_event_type' AS "constraint", count(*) FILTER (WHERE event_type IS NULL) AS violations FROM u_fact_booking_events
UNION ALL SELECT 'fact_booking_events' AS "table", 'not_null_created_at' AS "constraint", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM u_fact_booking_events
UNION ALL SELECT 'fact_booking_events' AS "table", 'not_null_created_day' AS "constraint", count(*) FILTER (WHERE created_day IS NULL) AS violations FROM u_fact_booking_events
UNION ALL SELECT 'fact_booking_events' AS "table", 'not_null_created_hour' AS "constraint", count(*) FILTER (WHERE created_hour IS NULL) AS violations FROM u_fact_booking_events
UNION ALL SELECT 'fact_booking_events', 'primary_key', coalesce(sum(n - 1), 0) FROM (SELECT event_id, count(*) AS n FROM u_fact_booking_events GROUP BY event_id)
UNION ALL SELECT 'fact_booking_events', 'fk_booking_id', count(*) FROM u_fact_booking_events WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM u_fact_bookings WHERE booking_id IS NOT NULL)
