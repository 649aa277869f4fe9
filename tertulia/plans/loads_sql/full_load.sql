SELECT 'users' AS entity, count(*) AS rows_loaded FROM u_clean
UNION ALL SELECT 'chats', count(*) FROM c_clean
UNION ALL SELECT 'members', count(*) FROM mb_kept k
  WHERE EXISTS (SELECT 1 FROM bridge_chat_members b WHERE b.chat_id = k.chat_id AND b.user_id = k.user_id)
UNION ALL SELECT 'messages', count(*) FROM msg_kept WHERE message_id IN (SELECT message_id FROM fact_messages)
UNION ALL SELECT 'reactions', count(*) FROM r_clean k
  WHERE EXISTS (SELECT 1 FROM fact_reactions f WHERE f.message_id = k.message_id AND f.user_id = k.user_id AND f.emoji = k.emoji)
UNION ALL SELECT 'bookings', count(*) FROM b_clean WHERE booking_id IN (SELECT booking_id FROM fact_bookings)
UNION ALL SELECT 'booking_events', count(*) FROM e_clean WHERE event_id IN (SELECT event_id FROM fact_booking_events)
