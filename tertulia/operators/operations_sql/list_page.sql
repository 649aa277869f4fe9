SELECT resource, CAST(rn - lo AS INTEGER) AS position, id FROM (
  SELECT 'users' AS resource, user_id AS id, row_number() OVER (ORDER BY created_at DESC, user_id DESC) AS rn, 100 AS lo, 150 AS hi FROM dim_users
  UNION ALL SELECT 'chats', chat_id, row_number() OVER (ORDER BY created_at DESC, chat_id DESC), 100, 150 FROM dim_chats
  UNION ALL SELECT 'bookings', booking_id, row_number() OVER (ORDER BY booking_id), 500, 750 FROM fact_bookings
  UNION ALL SELECT 'booking_events', event_id, row_number() OVER (ORDER BY event_id), 500, 750 FROM fact_booking_events
) WHERE rn > lo AND rn <= hi
