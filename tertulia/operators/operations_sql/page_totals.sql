SELECT 'users' AS resource, CAST(NULL AS BIGINT) AS parent_id, count(*) AS total, CAST(ceil(count(*) / 250) AS BIGINT) AS total_pages FROM dim_users
UNION ALL SELECT 'chats', NULL, count(*), CAST(ceil(count(*) / 250) AS BIGINT) FROM dim_chats
UNION ALL SELECT 'bookings', NULL, count(*), greatest(CAST(ceil(count(*) / 250) AS BIGINT), 1) FROM fact_bookings
UNION ALL SELECT 'booking_events', NULL, count(*), greatest(CAST(ceil(count(*) / 250) AS BIGINT), 1) FROM fact_booking_events
UNION ALL SELECT 'members', c.chat_id, count(b.user_id), CAST(ceil(count(b.user_id) / 250) AS BIGINT)
  FROM dim_chats c LEFT JOIN bridge_chat_members b ON b.chat_id = c.chat_id GROUP BY c.chat_id
UNION ALL SELECT 'messages', c.chat_id, count(m.message_id), CAST(ceil(count(m.message_id) / 250) AS BIGINT)
  FROM dim_chats c LEFT JOIN fact_messages m ON m.chat_id = c.chat_id GROUP BY c.chat_id
