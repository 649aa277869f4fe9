SELECT coalesce(booking_type, 'untyped') AS booking_type, count(*) AS bookings,
  count(*) FILTER (WHERE status = 'CONFIRMED') AS confirmed,
  count(*) FILTER (WHERE status = 'PENDING') AS pending,
  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM fact_bookings GROUP BY 1 ORDER BY bookings DESC, 1
