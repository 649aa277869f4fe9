SELECT coalesce(b.booking_type, 'untyped') AS booking_type, CAST(date_trunc('week', b.created_day) AS DATE) AS week,
  count(*) AS bookings,
  count(*) FILTER (WHERE b.status = 'CONFIRMED') AS confirmed,
  count(*) FILTER (WHERE b.status = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE b.status = 'PENDING') AS pending,
  count(*) FILTER (WHERE c.first_at IS NOT NULL AND epoch_us(c.first_at) - epoch_us(b.created_at) < 604800000000) AS confirmed_in_time,
  CAST((20000 * CAST(count(*) FILTER (WHERE c.first_at IS NOT NULL AND epoch_us(c.first_at) - epoch_us(b.created_at) < 604800000000) AS HUGEINT)
        + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_confirmed_in_time
FROM fact_bookings b
LEFT JOIN (SELECT booking_id, min(created_at) AS first_at FROM fact_booking_events WHERE event_type = 'confirmed' GROUP BY 1) c
  ON c.booking_id = b.booking_id
GROUP BY 1, 2 ORDER BY 2, 1
