SELECT 'users' AS entity, CAST(count(*) AS BIGINT) AS total FROM dim_users
UNION ALL SELECT 'chats', count(*) FROM dim_chats
UNION ALL SELECT 'messages', count(*) FROM fact_messages
UNION ALL SELECT 'reactions', count(*) FROM fact_reactions
UNION ALL SELECT 'bookings', count(*) FROM fact_bookings
