SELECT created_day AS day, count(*) AS bookings,
  count(*) FILTER (WHERE status = 'CONFIRMED') AS confirmed,
  count(*) FILTER (WHERE status = 'PENDING') AS pending
FROM fact_bookings WHERE created_day >= DATE '2024-01-04' GROUP BY 1 ORDER BY 1
