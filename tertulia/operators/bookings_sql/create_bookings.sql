SELECT (SELECT coalesce(max(booking_id), 0) FROM fact_bookings) + rn AS booking_id, message_id, chat_id,
  sender_id AS user_id, 'room' AS booking_type, CAST(NULL AS TIMESTAMP) AS booking_date, 'PENDING' AS status,
  (SELECT coalesce(max(event_id), 0) FROM fact_booking_events) + rn AS event_id
FROM (
  SELECT m.*, row_number() OVER (ORDER BY created_at, message_id) AS rn FROM fact_messages m
  WHERE sender_id IS NOT NULL
    AND message_id NOT IN (SELECT message_id FROM fact_bookings WHERE message_id IS NOT NULL)
    AND NOT (sender_id = 1 AND regexp_full_match(body, ' Booking #\d+ creado exitosamente\.?'))
    AND coalesce((contains(lower(body), 'reservar') OR contains(lower(body), 'reserva') OR contains(lower(body), 'reservación') OR contains(lower(body), 'reservacion') OR contains(lower(body), 'booking') OR contains(lower(body), 'book') OR contains(lower(body), 'agendar') OR contains(lower(body), 'agenda') OR contains(lower(body), 'agendamiento') OR contains(lower(body), 'cita') OR contains(lower(body), 'citas') OR contains(lower(body), 'reservar sala') OR contains(lower(body), 'reservar habitación') OR contains(lower(body), 'reservar cuarto') OR contains(lower(body), 'sala disponible') OR contains(lower(body), 'habitación disponible') OR contains(lower(body), 'necesito sala') OR contains(lower(body), 'necesito habitación') OR contains(lower(body), 'disponible') OR contains(lower(body), 'disponibilidad')), false)
)
