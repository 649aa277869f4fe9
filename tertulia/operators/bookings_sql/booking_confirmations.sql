SELECT booking_id, (SELECT coalesce(max(message_id), 0) FROM fact_messages) + row_number() OVER (ORDER BY booking_id) AS message_id,
  chat_id, CAST(1 AS BIGINT) AS sender_id, ' Booking #' || CAST(booking_id AS VARCHAR) || ' creado exitosamente.' AS body,
  TIMESTAMP '2024-02-03 12:00:00' AS created_at
FROM fact_bookings
