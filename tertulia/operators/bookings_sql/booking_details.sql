SELECT b.booking_id,
  CASE WHEN e.event_id IS NULL THEN 0
       ELSE CAST(row_number() OVER (PARTITION BY b.booking_id ORDER BY e.created_at, e.event_id) AS INTEGER) END AS pos,
  b.chat_id, b.user_id, b.status, e.event_id, e.event_type, e.created_at
FROM fact_bookings b LEFT JOIN fact_booking_events e ON e.booking_id = b.booking_id
