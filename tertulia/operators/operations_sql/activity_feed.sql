SELECT 'Chat Created' AS event, created_at AS ts, CAST(NULL AS BIGINT) AS user_id,
  CAST(json_object('type', type) AS VARCHAR) AS props FROM dim_chats
UNION ALL SELECT 'Message Sent', created_at, sender_id,
  CAST(json_object('has_reply', CASE WHEN reply_to_id IS NULL THEN 'false' ELSE 'true' END,
                   'length', CAST(message_length AS VARCHAR)) AS VARCHAR) FROM fact_messages
UNION ALL SELECT 'Reaction Added', created_at, user_id, CAST(json_object('emoji', emoji) AS VARCHAR) FROM fact_reactions
UNION ALL SELECT 'Booking Created', created_at, user_id,
  CASE WHEN booking_type IS NULL THEN '{}' ELSE CAST(json_object('booking_type', booking_type) AS VARCHAR) END FROM fact_bookings
