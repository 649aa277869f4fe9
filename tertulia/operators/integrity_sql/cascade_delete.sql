-- Remove chat 1 and the three users with most messages, with the schema's on-delete rules.
WITH gone_users AS (
  SELECT u.user_id FROM dim_users u LEFT JOIN fact_messages m ON m.sender_id = u.user_id
  GROUP BY u.user_id ORDER BY count(m.message_id) DESC, u.user_id LIMIT 3
),
gone_chats AS (SELECT 1 AS chat_id),
msgs_after AS (SELECT * FROM fact_messages WHERE chat_id NOT IN (SELECT chat_id FROM gone_chats)),
removed_msgs AS (SELECT message_id FROM fact_messages WHERE message_id NOT IN (SELECT message_id FROM msgs_after)),
bookings_after AS (
  SELECT * FROM fact_bookings
  WHERE (chat_id IS NULL OR chat_id NOT IN (SELECT chat_id FROM gone_chats))
    AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone_users))
),
removed_bookings AS (
  SELECT booking_id FROM fact_bookings WHERE booking_id NOT IN (SELECT booking_id FROM bookings_after)
)
SELECT 'dim_users' AS "table", (SELECT count(*) FROM dim_users) AS rows_before,
  (SELECT count(*) FROM dim_users WHERE user_id NOT IN (SELECT user_id FROM gone_users)) AS rows_after, 0 AS rows_nulled
UNION ALL SELECT 'dim_chats', (SELECT count(*) FROM dim_chats),
  (SELECT count(*) FROM dim_chats WHERE chat_id NOT IN (SELECT chat_id FROM gone_chats)), 0
UNION ALL SELECT 'bridge_chat_members', (SELECT count(*) FROM bridge_chat_members),
  (SELECT count(*) FROM bridge_chat_members WHERE chat_id NOT IN (SELECT chat_id FROM gone_chats)
     AND user_id NOT IN (SELECT user_id FROM gone_users)), 0
UNION ALL SELECT 'fact_messages', (SELECT count(*) FROM fact_messages), (SELECT count(*) FROM msgs_after),
  (SELECT count(*) FROM msgs_after WHERE sender_id IN (SELECT user_id FROM gone_users))
UNION ALL SELECT 'fact_reactions', (SELECT count(*) FROM fact_reactions),
  (SELECT count(*) FROM fact_reactions WHERE chat_id NOT IN (SELECT chat_id FROM gone_chats)
     AND user_id NOT IN (SELECT user_id FROM gone_users) AND message_id NOT IN (SELECT message_id FROM removed_msgs)), 0
UNION ALL SELECT 'fact_bookings', (SELECT count(*) FROM fact_bookings), (SELECT count(*) FROM bookings_after),
  (SELECT count(*) FROM bookings_after WHERE message_id IN (SELECT message_id FROM removed_msgs))
UNION ALL SELECT 'fact_booking_events', (SELECT count(*) FROM fact_booking_events),
  (SELECT count(*) FROM fact_booking_events WHERE booking_id NOT IN (SELECT booking_id FROM removed_bookings)), 0
